"""Curation rules and reports, implemented as DataFrame transformations. None of them writes output."""
