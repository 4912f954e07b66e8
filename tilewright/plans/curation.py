"""Main curation job: transform catalogue images into knowledge-base records.

Images from the selected publications are kept if they are public and their effector is not on the denylist. Each
overview image, and each complete set of high-magnification brain tiles, becomes a *branch row*. Joining a branch row
to its line's constructs produces a *record*, which is accepted if both constructs are known and quarantined otherwise.

``seq`` defines the images' source order and may be of any sortable type. ``scope`` lists the key columns that
identify each run when several runs are processed together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright import vocabulary
from tilewright.functions import naming
from tilewright.functions.predicates import (
    has_both_constructs,
    null_as_false,
    in_branch,
    is_chosen,
    matches_doi,
)
from tilewright.functions.text import strip_tokens, format_tsv_line
from tilewright.operators.groups import (
    assemble_groups,
    get_complete_group_variants,
    union_all,
)
from tilewright.operators.joins import enrich, flag_matches
from tilewright.operators.ordering import number_sections, number_sorted_groups
from tilewright.operators.patterns import PatternList
from tilewright.schema import (
    ARCHIVE_FIELDS,
    CATALOGUE_FIELDS,
    CONSTRUCT_FIELDS,
    RECORD_FIELDS,
    WARNING_FIELDS,
    select_required,
)
from tilewright.sources.scratch import checkpoint, tabulate
from tilewright.vocabulary import (
    BRAIN_OVERVIEW,
    BRAIN_TILES,
    CORD_OVERVIEW,
    OVERVIEW_BRANCHES,
    Branch,
)


def get_denylist_patterns(denylist: DataFrame) -> PatternList:
    """Return the denylist patterns. Blank entries are ignored, since they would match every effector."""
    entries = select_required(denylist, "denylist", ["effector_pattern"])
    return PatternList(
        entries.filter("trim(effector_pattern) <> ''"), "effector_pattern"
    )


def select_construct_columns(constructs: DataFrame) -> DataFrame:
    """Select the construct table columns required for curation."""
    return select_required(constructs, "constructs", ["symbol", *CONSTRUCT_FIELDS])


@dataclass(frozen=True)
class Lookups:
    """The three lookup tables that curators maintain alongside the catalogue."""

    reporters: DataFrame
    denylist: PatternList
    constructs: DataFrame

    @classmethod
    def of(
        cls, reporters: DataFrame, denylist: DataFrame, constructs: DataFrame
    ) -> "Lookups":
        """Build the lookups from their source tables, failing fast if a required column is missing."""
        genotypes = select_required(
            reporters, "reporters", ["reporter_code", "genotype"]
        )
        return cls(
            genotypes,
            get_denylist_patterns(denylist),
            select_construct_columns(constructs),
        )


def select_published_images(images: DataFrame) -> DataFrame:
    """Return the public images with only the columns required for curation."""
    return select_required(images, "images", ["seq", *CATALOGUE_FIELDS]).filter(
        matches_doi()
    )


def select_publications(
    images: DataFrame, doi_pattern: str | tuple[str, ...]
) -> DataFrame:
    """Return public images whose DOI satisfies ``is_chosen``. Use ``|`` in a regex to match several publications."""
    return select_published_images(images).filter(is_chosen(doi_pattern))


def attach_genotypes(images: DataFrame, reporters: DataFrame) -> DataFrame:
    """Join ``reporter_code`` and ``genotype`` on each image's effector. Duplicate codes yield one row per match."""
    return enrich(
        images,
        reporters.selectExpr("reporter_code AS effector", "reporter_code", "genotype"),
        ["effector"],
    )


def filter_eligible_images(
    images: DataFrame, reporters: DataFrame, denylist: PatternList
) -> DataFrame:
    """Drop images of stochastic effectors, which show a different part of a line each time, and add genotypes."""
    return attach_genotypes(denylist.exclude(images, "effector"), reporters)


def route_to_branches(images: DataFrame, branches: Sequence[Branch]) -> DataFrame:
    """Return one row per image and matching branch, with the branch's rank in ``branch``."""
    ranks = F.array(*(F.when(in_branch(branch), branch.rank) for branch in branches))
    return (
        images.filter(in_branch(*branches))
        .withColumn("branch", F.explode(ranks))
        .filter("branch IS NOT NULL")
    )


def select_brain_tiles(images: DataFrame) -> DataFrame:
    """Return high-magnification brain images with a slide code, giving stitched images an explicit tile name."""
    return (
        images.filter(in_branch(BRAIN_TILES))
        .filter("slide_code IS NOT NULL")
        .withColumn("tile", naming.tile_name())
    )


def assemble_tile_sets(images: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate each slide's complete set of brain tiles into a row that lists them, and drop incomplete sets.

    Every column except ``seq`` and ``tile`` is a specimen attribute. If a slide's tiles differ in any attribute, the
    slide yields one row per variant, with the ``seq`` of that variant's first tile.
    """
    group_args = (
        [*scope, "slide_code"],
        "tile",
        vocabulary.REQUIRED_TILES,
        "seq",
        vocabulary.TILE_SEPARATOR,
    )
    slides = assemble_groups(
        select_brain_tiles(images), *group_args, shuffle_by=["slide_code"]
    )
    # The stitched image is required but is not a region, so remove it from the list unless it comes first.
    stitched_token = vocabulary.TILE_SEPARATOR + vocabulary.STITCHED_TILE
    return slides.withColumn("tile", strip_tokens(F.col("tile"), [stitched_token]))


def select_overview_rows(eligible_images: DataFrame) -> DataFrame:
    """Return the branch rows that represent a single image. Duplicate images are preserved."""
    return route_to_branches(eligible_images, OVERVIEW_BRANCHES)


def annotate(df: DataFrame, year: Column) -> DataFrame:
    """Add the label, file name, terms, template and comment. The input must already have a genotype column."""
    return df.withColumn("tile", naming.tile_name()).withColumns(
        {
            "label": naming.build_label(year),
            "filename": naming.filename(),
            "part_of": naming.part_of(),
            "template": naming.template(),
            "comment": naming.comment(),
        }
    )


def _tile_set_slide_code() -> Column:
    return F.expr(f"if(branch = {BRAIN_TILES.rank}, slide_code, NULL)")


def _reduce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce the partitions of a large scan to avoid writing the filtered result as many small files."""
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(n_partitions, spark.sparkContext.defaultParallelism))


class Selection:
    """A run's selected images and their tile sets, materialised from a single catalogue scan.

    Images are tagged with their branches and written to columnar storage without a shuffle. Images that match no
    branch are stored only if ``for_archive`` is set, and only with the values needed for archive row numbering.
    """

    def __init__(
        self,
        selected_images: DataFrame,
        lookups: Lookups,
        scope: Sequence[str] = (),
        for_archive: bool = True,
    ):
        flagged = lookups.denylist.flag(
            selected_images.drop("doi"), "effector", "is_denied"
        )
        is_overview = in_branch(*OVERVIEW_BRANCHES)
        is_tile = in_branch(BRAIN_TILES)
        image_role = (
            F.when(is_overview & is_tile, "both")
            .when(is_overview, "overview")
            .when(is_tile, "tile")
        )
        if for_archive:
            routed = flagged.withColumn(
                "use",
                F.coalesce(F.when(~F.col("is_denied"), image_role), F.lit("none")),
            )
        else:
            routed = flagged.filter(
                (is_overview | is_tile) & ~F.col("is_denied")
            ).withColumn("use", image_role)
        images = attach_genotypes(routed.drop("is_denied"), lookups.reporters)
        detail_columns = images.drop(*scope, "seq", "genotype", "use").columns
        images = images.withColumns(
            {
                column: F.expr(f"if(use = 'none', NULL, `{column}`)")
                for column in detail_columns
            }
        )
        self._scope = scope
        self._for_archive = for_archive
        self._images = tabulate(_reduce_partitions(images), compression="zstd")
        self._overviews = self._images.filter("use IN ('overview', 'both')").drop("use")
        tile_sets = assemble_tile_sets(
            self._images.filter("use IN ('tile', 'both')").drop("use"), scope
        )
        self._tile_sets = checkpoint(
            tile_sets.withColumn("branch", F.lit(BRAIN_TILES.rank))
        )

    def branch_rows(self) -> DataFrame:
        """Return the union of the overview images and the complete tile sets."""
        return select_overview_rows(self._overviews).unionByName(self._tile_sets)

    def archive_rows(self, year: Column) -> DataFrame:
        """Return the audit archive in file order: branch rows with source and derived columns, preserving nulls.

        An overview's ``row_index`` is its position among all selected images, so gaps show where images were
        dropped or aggregated into tile sets. Tile sets are numbered separately, by slide. With a scope, rows are
        ordered within each run, and each partition holds a contiguous range of every run.
        """
        if not self._for_archive:
            raise ValueError("the selection was not made for an archive")
        # Non-overview images are only needed for row numbering, so null out their detail columns before sorting.
        detail_columns = self._overviews.drop(*self._scope, "seq", "genotype").columns
        overview_details = {
            column: F.expr(f"if(use IN ('overview', 'both'), `{column}`, NULL)")
            for column in detail_columns
        }
        # Only tile sets have a branch at this point, so a single sort can number tile sets and images separately.
        combined = union_all(
            [self._images.withColumns(overview_details).drop("use"), self._tile_sets]
        )
        sort_keys = [_tile_set_slide_code(), "seq", "genotype"]
        group_keys = [*self._scope, "branch"]
        # Omit the scope from the range keys so an image's copies across runs are colocated and compress together.
        partitioned = combined.repartitionByRange(
            "branch", *sort_keys
        ).sortWithinPartitions(*group_keys, *sort_keys)
        if self._scope:
            numbered = number_sorted_groups(partitioned, group_keys, "row_index")
        else:
            numbered, _ = number_sections(partitioned, "branch", "row_index")
        images = numbered.filter("branch IS NULL")
        tile_sets = numbered.filter("branch IS NOT NULL")
        # Each branch of each run is already sorted after numbering.
        ordered = union_all(
            [
                route_to_branches(images, [BRAIN_OVERVIEW]),
                tile_sets,
                route_to_branches(images, [CORD_OVERVIEW]),
            ]
        )
        if self._scope:
            # A write partitioned by run would otherwise sort the rows by run only.
            ordered = ordered.sortWithinPartitions(*group_keys, "row_index")
        return annotate(ordered, year).selectExpr(*self._scope, *ARCHIVE_FIELDS)


def count_branch_rows(
    selected_images: DataFrame, lookups: Lookups, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of branch rows per run and line without building a ``Selection`` or tile lists."""
    eligible_images = filter_eligible_images(
        selected_images.drop("seq", "doi"), lookups.reporters, lookups.denylist
    )
    tile_sets = get_complete_group_variants(
        select_brain_tiles(eligible_images),
        [*scope, "slide_code"],
        "tile",
        vocabulary.REQUIRED_TILES,
    )
    return (
        union_all([select_overview_rows(eligible_images), tile_sets])
        .groupBy(*scope, "publishing_name")
        .count()
    )


def attach_constructs(df: DataFrame, constructs: DataFrame) -> DataFrame:
    """Join ``constructs`` on each row's line and derive the row's ``status``.

    A line listed several times yields one row per match. The stock codes ``ad`` and ``dbd`` are never a fallback
    for missing constructs.
    """
    constructs_by_name = constructs.withColumnRenamed("symbol", "publishing_name")
    status = F.when(has_both_constructs(), vocabulary.ACCEPTED).otherwise(
        vocabulary.QUARANTINED
    )
    return enrich(df, constructs_by_name, ["publishing_name"]).withColumn(
        "status", status
    )


def term_warnings(
    annotated_rows: DataFrame, constructs: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one warning per sex or area with no vocabulary term, given a run's rows before the construct join.

    Each warning identifies the row's records by ``filename``, ``label`` and ``part_of``. ``is_accepted`` indicates
    whether any of them is accepted.
    """
    is_unknown = {
        column: ~null_as_false(F.col(column).isin(*known_values))
        for column, known_values in vocabulary.KNOWN_VALUES.items()
    }
    violations = [
        F.when(
            condition,
            F.struct(
                F.lit(column).alias("column_name"), F.col(column).alias("bad_value")
            ),
        )
        for column, condition in is_unknown.items()
    ]
    id_columns = ["filename", "label", "part_of"]
    invalid_rows = annotated_rows.filter(F.greatest(*is_unknown.values())).fillna(
        "", subset=id_columns
    )
    warnings = invalid_rows.select(
        *scope,
        "publishing_name",
        *id_columns,
        F.inline(F.array_compact(F.array(*violations))),
    )
    loadable_names = constructs.filter(has_both_constructs()).selectExpr(
        "symbol AS publishing_name"
    )
    # Materialise first, or a large construct table would cause two full scans: one to count lines and one to join.
    return flag_matches(tabulate(warnings), loadable_names, "is_accepted").select(
        *scope, *WARNING_FIELDS
    )


def _derive_record_fields(df: DataFrame, year: Column) -> DataFrame:
    """Derive the record fields. They are long strings, so call this after any shuffles that do not need them."""
    return (
        annotate(df, year)
        .withColumn("synonyms", naming.format_synonyms())
        .fillna("", subset=list(RECORD_FIELDS))
    )


def make_records(
    branch_rows: DataFrame, constructs: DataFrame, year: Column
) -> DataFrame:
    """Convert branch rows to records by adding ``status`` and the eight record fields, with '' for null."""
    return _derive_record_fields(attach_constructs(branch_rows, constructs), year)


def make_sorted_records(
    branch_rows: DataFrame,
    constructs: DataFrame,
    year: Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build records as in ``make_records``, sorted by status and then in output file order.

    File order is brain overviews by source order, tile sets by slide, then cord overviews by source order. Records
    of the same image are ordered by their text. Each partition holds a contiguous range of every ``scope``.
    """
    sort_keys = ["branch", _tile_set_slide_code(), "seq"]
    partitioned = attach_constructs(branch_rows, constructs).repartitionByRange(
        "status", *sort_keys
    )
    return _derive_record_fields(partitioned, year).sortWithinPartitions(
        "status", *scope, *sort_keys, format_tsv_line(RECORD_FIELDS)
    )


def curate(
    images: DataFrame, lookups: Lookups, doi_pattern: str, year: str
) -> DataFrame:
    """Return the records for publications matching ``doi_pattern``, each with its ``status``."""
    branch_rows = Selection(
        select_publications(images, doi_pattern), lookups, for_archive=False
    ).branch_rows()
    return make_records(branch_rows, lookups.constructs, F.lit(year)).selectExpr(
        *RECORD_FIELDS, "status"
    )


def filter_by_status(records: DataFrame, status: str) -> DataFrame:
    """Filter records to the given status and drop the ``status`` column."""
    return records.filter(f"status = '{status}'").drop("status")
