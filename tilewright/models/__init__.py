"""Models trained on the catalogue to infer its missing data. All models are deterministic."""
