"""Entry point for ``python -m tilewright`` and ``spark-submit``."""

from tilewright.cli import main

if __name__ == "__main__":
    main()
