"""SQL fragments shared by the reference queries.

Rules and constants are deliberately redefined here rather than imported, so that the SQL is an independent check on
the library.
"""

ATTRIBUTES = """publishing_name, ad, dbd, gender, area, slide_code, objective, sample_id, age, published_externally,
    effector, line, objective_name, mounting_protocol"""
IMAGE = """publishing_name, ad, dbd, gender, area, slide_code, objective, sample_id, tile, age, published_externally,
    effector, line, objective_name, mounting_protocol"""
RECORD = (
    "filename, label, ad_construct, dbd_construct, part_of, template, synonyms, comment"
)

PUBLISHED = "contains(published_externally, '1')"
DOI_FILTER = "regexp_matches(doi, '10.0000/nq.1|10.0000/vx.2')"
BRAIN_20X = "(contains(area, 'Brain') AND contains(objective, '20x'))"
BRAIN_63X = "(contains(area, 'Brain') AND contains(objective, '63x'))"
VNC_20X = "(contains(area, 'VNC') AND contains(objective, '20x'))"
LOADABLE = "coalesce(ad_construct NOT IN ('', 'NOT_IN_FB') AND dbd_construct NOT IN ('', 'NOT_IN_FB'), false)"
TILE_SET_COMPLETE = """(bool_or(contains(tile, 'left_dorsal')) AND bool_or(contains(tile, 'right_dorsal'))
    AND bool_or(contains(tile, 'ventral')) AND bool_or(contains(tile, 'null')))"""
TILES = f"(SELECT * REPLACE (coalesce(tile, 'null') AS tile) FROM images WHERE {BRAIN_63X} AND slide_code IS NOT NULL)"

DENY_PATTERNS = """(SELECT DISTINCT effector_pattern FROM denylist
    WHERE trim(effector_pattern, ' ') <> '' AND try(regexp_matches('', effector_pattern)) IS NOT NULL)"""
DENIED = f"""coalesce(effector IN (SELECT effector FROM (SELECT DISTINCT effector FROM {{images}})
    JOIN {DENY_PATTERNS} ON try(regexp_matches(effector, effector_pattern))), false)"""

LATEST_FIXES = """(SELECT * FROM construct_fixes WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fixed_at DESC, fix_id DESC) = 1)"""
FIXED_CONSTRUCTS = f"""(
    SELECT symbol, ad_construct, dbd_construct, fix_id FROM {LATEST_FIXES} WHERE NOT withdrawn
    UNION ALL
    SELECT symbol, ad_construct, dbd_construct, NULL FROM constructs ANTI JOIN construct_fixes USING (symbol))"""

_SHORT_LINE = (
    "replace(replace(replace(coalesce(line, ''), 'GMR_', ''), 'JRC_', ''), 'BJD_', '')"
)
_LINE_WORDS = rf"""regexp_extract_all(
    replace({_SHORT_LINE}, 'JHS_', '') || ' ' || coalesce(line, '') || ' JRC_' || {_SHORT_LINE}, '[^\s\v\x85\pZ]+')"""
SYNONYM_LIST = f"list_filter({_LINE_WORDS}, lambda word, i: list_position({_LINE_WORDS}, word) = i)"

ANNOTATIONS = """
    'JRC_' || publishing_name || '_' || area || '_' || batch_year || '_' || slide_code || '_' || objective AS label,
    objective || '-' || area || '-' || sample_id AS filename,
    CASE gender WHEN 'Female' THEN 'female organism|' WHEN 'Male' THEN 'male organism|' ELSE '' END
        || CASE area WHEN 'Brain' THEN 'adult brain' WHEN 'VNC' THEN 'adult ventral nerve cord' ELSE '' END AS part_of,
    CASE area WHEN 'Brain' THEN 'JRC2018Unisex_c' WHEN 'VNC' THEN 'JRC2018UnisexVNC_c' ELSE '' END AS template,
    'tile(s): ''' || tile || ''', effector genotype: ''' || genotype || ''', objective: ''' || objective_name
        || ''', mounting protocol: ''' || mounting_protocol || ''', slide_code: ''' || slide_code
        || ''', age: ''' || age || '''' AS comment"""

_LEGACY_STEM = "'JRC_' || publishing_name || '_' || area || '_2025_'"
LEGACY_LABEL = f"{_LEGACY_STEM} || '_' || row_number() OVER (PARTITION BY {_LEGACY_STEM} ORDER BY seq)"


def select_run_images(table: str, condition: str = DOI_FILTER) -> str:
    """Build a query selecting the default run's images from ``table``, with the columns ``curation`` expects."""
    return f"SELECT '{table}' AS run, '2025' AS batch_year, * FROM {table} WHERE {condition}"


def curation(
    images_sql: str = select_run_images("images"), constructs: str = "constructs"
) -> str:
    """Build a WITH clause for the main job, exposing ``eligible``, ``branch_rows``, ``records`` and ``accepted``.

    ``images_sql`` selects the images for one or more runs and must include ``run`` and ``batch_year`` columns.
    """
    return f"""
WITH chosen AS ({images_sql}),
selected AS (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY seq, genotype NULLS FIRST) - 1 AS row_index
    FROM chosen LEFT JOIN reporters ON effector IS NOT DISTINCT FROM reporter_code WHERE {PUBLISHED}),
eligible AS (SELECT * FROM selected WHERE NOT {DENIED.format(images="chosen")}),
named AS (SELECT * EXCLUDE (doi, captured_at) REPLACE (coalesce(tile, 'null') AS tile) FROM eligible),
tiles AS (
    SELECT run, batch_year, {IMAGE}, reporter_code, genotype, min(seq) AS seq
    FROM named WHERE {BRAIN_63X} GROUP BY ALL),
slides AS (
    SELECT run, slide_code, replace(string_agg(tile, ', ' ORDER BY seq), ', null', '') AS tile
    FROM tiles GROUP BY run, slide_code HAVING {TILE_SET_COMPLETE}),
variants AS (SELECT run, batch_year, {ATTRIBUTES}, reporter_code, genotype, min(seq) AS seq FROM tiles GROUP BY ALL),
branch_rows AS (
    SELECT *, {ANNOTATIONS} FROM (
        SELECT 1 AS branch, * FROM named WHERE {BRAIN_20X}
        UNION ALL BY NAME
        SELECT 2 AS branch, *,
            row_number() OVER (PARTITION BY run ORDER BY slide_code, seq, genotype NULLS FIRST) - 1 AS row_index
        FROM variants JOIN slides USING (run, slide_code)
        UNION ALL BY NAME
        SELECT 3 AS branch, * FROM named WHERE {VNC_20X})),
records AS (
    SELECT run, branch, seq, slide_code, publishing_name,
        coalesce(filename, '') AS filename, coalesce(label, '') AS label,
        coalesce(ad_construct, '') AS ad_construct, coalesce(dbd_construct, '') AS dbd_construct, part_of, template,
        array_to_string({SYNONYM_LIST}, '|') AS synonyms, coalesce(comment, '') AS comment,
        if({LOADABLE}, 'accepted', 'quarantined') AS status
    FROM branch_rows LEFT JOIN {constructs} ON publishing_name IS NOT DISTINCT FROM symbol),
accepted AS (SELECT run, {RECORD} FROM records WHERE status = 'accepted')"""


def legacy_curation(listing: str, constructs: str) -> str:
    """Build a subquery for the legacy job's records, including their ``seq`` and ``publishing_name``."""
    return f"""(
    SELECT seq, coalesce(filename, '') AS filename, coalesce(label, '') AS label,
        coalesce(ad_construct, '') AS ad_construct, coalesce(dbd_construct, '') AS dbd_construct,
        CASE gender WHEN 'Female' THEN 'female organism|' WHEN 'Male' THEN 'male organism|' ELSE 'nan' END
            || CASE area WHEN 'Brain' THEN 'adult brain' WHEN 'VNC' THEN 'thoracico-abdominal ganglion' ELSE '' END
            AS part_of,
        if({LOADABLE}, 'accepted', 'quarantined') AS status, publishing_name
    FROM (SELECT *, {LEGACY_LABEL} AS label FROM {listing} WHERE {DOI_FILTER})
    LEFT JOIN {constructs} ON publishing_name IS NOT DISTINCT FROM symbol)"""


def delimited_records(
    kind: str, separator: str, columns: dict[str, str], padded_header: bool = False
) -> str:
    """Build a subquery that parses delimited files of the given kind. ``columns`` maps headers to output columns."""
    quoted_pattern = '"((?:[^"]|"")*)"?'
    field_pattern = rf"(?:{quoted_pattern})?[^{separator}\n]*"
    # Match fields non-greedily so that the CR of a CRLF is consumed as part of the line terminator.
    line_pattern = rf"({field_pattern}?(?:{separator}{field_pattern}?)*)(?:\r?\n|$)"
    header_expr = (
        r"regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
        if padded_header
        else "name"
    )
    select_list = ", ".join(
        f"filled[list_position(header, '{header}')] AS {column}"
        for header, column in columns.items()
    )
    return f"""(
    WITH lines AS (
        SELECT file_name, unnest(found) AS line, generate_subscripts(found, 1) - 2 AS place FROM (
            SELECT file_name, list_filter(regexp_extract_all(file_text, '{line_pattern}', 1), lambda line: line <> '') AS found
            FROM delimited_files WHERE kind = '{kind}')),
    split AS (
        SELECT file_name, place, list_transform(regexp_extract_all('{separator}' || line, '{separator}({field_pattern})', 1),
            lambda f: replace(regexp_extract(f, '^{quoted_pattern}', 1), '""', '"') || regexp_replace(f, '^{quoted_pattern}', '')
        ) AS fields FROM lines)
    SELECT file_name, place, {select_list} FROM (
        SELECT *, list_transform(first(fields) OVER (PARTITION BY file_name ORDER BY place), lambda name: {header_expr})
                AS header,
            list_transform(fields, lambda f: if(f IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'),
                NULL, f)) AS filled
        FROM split)
    WHERE place >= 0 AND list_has_all(header, {list(columns)}))"""


def connected_components(edges_sql: str) -> str:
    """Build a query over ``(node, link)`` edges that labels each node with its component's minimum node and size."""
    return f"""
WITH RECURSIVE members AS ({edges_sql}),
labels(node, least_node) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM members
    UNION ALL
    SELECT b.node, min(labels.least_node)
    FROM labels JOIN members a USING (node) JOIN members b USING (link)
    JOIN recurring.labels known ON known.node = b.node
    WHERE labels.least_node < known.least_node GROUP BY b.node)
SELECT node, least_node, count(*) OVER (PARTITION BY least_node) AS n_nodes FROM labels"""
