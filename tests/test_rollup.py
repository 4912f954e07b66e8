"""Tests for the catalogue rollup, comparing subtotals with a brute-force calculation on synthetic rows."""

import random
from collections import Counter, defaultdict

from tests.comparison import rows
from tests.tables import images
from tilewright.plans.summaries import build_catalogue_rollup

ROLLUP_COLUMNS = ("doi", "area", "objective")
DISTINCT_COUNT_COLUMNS = ("slide_code", "publishing_name")


def test_rollup_counts_distinct_slides_and_names_without_expand(spark, capsys):
    rng = random.Random(0)
    choices = dict.fromkeys(ROLLUP_COLUMNS, ["a", "", None]) | dict.fromkeys(
        DISTINCT_COUNT_COLUMNS, [None, *map(str, range(40))]
    )
    catalogue = [
        {column: rng.choice(options) for column, options in choices.items()}
        for _ in range(200)
    ]
    groups = defaultdict(list)
    for image in catalogue:
        for depth in range(4):
            groups[
                depth,
                *(
                    image[column] if i < depth else None
                    for i, column in enumerate(ROLLUP_COLUMNS)
                ),
            ].append(image)
    rollup_df = build_catalogue_rollup(images(spark, *catalogue))
    assert rows(rollup_df) == Counter(
        (
            *key,
            len(group),
            len(group),
            *(
                len({image[column] for image in group} - {None})
                for column in DISTINCT_COUNT_COLUMNS
            ),
        )
        for key, group in groups.items()
    )
    rollup_df.explain()
    assert "Expand" not in capsys.readouterr().out
