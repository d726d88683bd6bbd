"""Report header and report status.

The header describes what a report actually contains: the segment values
present, the seasons and financial years found, the sale range and the cut-off
label. It reads every qualifying row, null gardens included. The status says
whether a report could be produced with both seasons, one, or none.

`pivot_with_header` computes the per-garden season sums of the league table
and the header facts in one aggregation over one scan, with two grouping sets:
(report, garden) for the league and (report, season, fin_year) for the header.
Every aggregate has a fixed-width buffer (sums, counts, flags), so the
aggregation stays hash-based with partial aggregation in every task; which of
the accepted segment values occur is kept as one flag per value, the values
being known from the report definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleboard.functions.seasons import shown_sale
from saleboard.operators.league import season_sums

# Header fields listing the segment values present, with their separators.
HEADER_LISTS = (("areas", "area", ","), ("est_blf", "est_blf", ","), ("centres", "centre", ", "), ("categories", "category", ","))


def _byte_order(values) -> list[str]:
    return sorted(set(values), key=lambda v: v.encode("utf-8"))


def _flag(column: str, i: int) -> str:
    return f"h_{column}_{i}"


def _facts(values: dict[str, list[str]], entity: str) -> list[Column]:
    flags = [
        F.max(F.when(F.col(col) == v, F.lit(1))).alias(_flag(col, i))
        for _, col, _ in HEADER_LISTS
        for i, v in enumerate(_byte_order(values[col]))
    ]
    return [*flags, F.max("sale_seq").alias("h_max_seq"), F.count(entity).alias("h_named")]


def header_facts(tagged: DataFrame, keys: list[str], values: dict[str, list[str]], entity: str = "garden") -> DataFrame:
    """The header facts of `pivot_with_header` alone, for jobs that need no
    league table: each row is aggregated once, not once per grouping set."""
    return tagged.groupBy(*keys, "season", "fin_year").agg(*_facts(values, entity)).withColumn("is_header", F.lit(True))


def pivot_with_header(
    tagged: DataFrame, keys: list[str], values: dict[str, list[str]], entity: str = "garden"
) -> DataFrame:
    """Season sums per (keys, entity) (rows with `is_header` false) and header
    facts per (keys, season, fin_year) (rows with `is_header` true), from one
    aggregation. `values` lists, per segment column, every value a qualifying
    row can hold (the union of the definitions' lists)."""
    sets = [[*keys, "cutoff", entity], [*keys, "season", "fin_year"]]
    out = tagged.groupingSets(sets, *keys, "cutoff", entity, "season", "fin_year").agg(
        *season_sums(),
        *_facts(values, entity),
        (F.grouping("season") == 0).alias("is_header"),
    )
    return out


def header_from_pivot(pivot: DataFrame, keys: list[str], values: dict[str, list[str]]) -> DataFrame:
    """Per report key: areas, est_blf, centres, categories (distinct values in
    byte order; centres joined by ', ', the rest by ','), the largest and
    smallest season and fin_year present, and the last sale present over both
    seasons as a printed sale number."""
    facts = pivot.filter(F.col("is_header"))
    lists = {}
    for field, col, _ in HEADER_LISTS:
        for i, _v in enumerate(_byte_order(values[col])):
            lists[_flag(col, i)] = F.max(_flag(col, i)).alias(_flag(col, i))
    per_key = facts.groupBy(*keys).agg(
        *lists.values(),
        F.max("season").alias("cur_season"),
        F.max("fin_year").alias("cur_fin_year"),
        F.min("season").alias("prev_season"),
        F.min("fin_year").alias("prev_fin_year"),
        shown_sale(F.max("h_max_seq")).cast("int").alias("to_sale"),
    )
    texts = {}
    for field, col, sep in HEADER_LISTS:
        present = [F.when(F.col(_flag(col, i)) == 1, F.lit(v)) for i, v in enumerate(_byte_order(values[col]))]
        texts[field] = F.array_join(F.array(*present), sep) if present else F.lit("")
    return per_key.select(
        *keys,
        *[texts[field].alias(field) for field, _, _ in HEADER_LISTS],
        "cur_season",
        "cur_fin_year",
        "prev_season",
        "prev_fin_year",
        "to_sale",
    )


def seasons_present(pivot: DataFrame, keys: list[str]) -> DataFrame:
    """Per report key: how many distinct seasons have a row with a non-null
    entity (the compared seasons are the only ones a qualifying row can have)."""
    facts = pivot.filter(F.col("is_header") & (F.col("h_named") > 0))
    return facts.groupBy(*keys).agg(F.count_distinct("season").cast("int").alias("seasons_present"))


def status_of(seasons: Column) -> Column:
    return (
        F.when(seasons >= 2, F.lit("ok"))
        .when(seasons == 1, F.lit("missing_season"))
        .otherwise(F.lit("empty"))
    )


# Labels of the nine header lines, in print order.
HEADER_LINES = (
    "Area: {areas}",
    "Est / Blf: {est_blf}",
    "Centre: {centres}",
    "Current Season: Season- {cur_season} FY- {cur_fin_year}",
    "Previous Season: Season- {prev_season} FY- {prev_fin_year}",
    "From Sale No: {from_sale}",
    "Category: {categories}",
    "To Sale No: {to_sale}",
    "Cut Off Qty: {cutoff_label}",
)


def _template(line: str) -> Column:
    parts = []
    rest = line
    while "{" in rest:
        before, after = rest.split("{", 1)
        field, rest = after.split("}", 1)
        if before:
            parts.append(F.lit(before))
        parts.append(F.col(field).cast("string"))
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def header_lines(header: DataFrame) -> DataFrame:
    """Nine numbered text lines per header row."""
    lines = F.array(*[_template(t) for t in HEADER_LINES])
    return header.select(
        "report", F.posexplode(lines).alias("pos", "text")
    ).select("report", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


# Plain-SQL statements (DuckDB dialect, over auction_lots and report_specs)
# of the header, its lines and the status of every definition.
def _named_specs_sql() -> str:
    return """
    SELECT spec_id, from_sale, cutoff_label,
           CAST(row_number() OVER (ORDER BY spec_id) AS INTEGER) AS report_order,
           report_name || repeat('_copy', CAST(row_number() OVER (PARTITION BY report_name ORDER BY spec_id) - 1
                                               AS INTEGER)) AS report
    FROM report_specs
    """


def _header_sql() -> str:
    from saleboard.operators.segments import SPEC_ROWS_BASE_SQL

    return f"""
    SELECT n.report,
           array_to_string(list_sort(list(DISTINCT r.area) FILTER (WHERE r.area IS NOT NULL)), ',') AS areas,
           array_to_string(list_sort(list(DISTINCT r.est_blf) FILTER (WHERE r.est_blf IS NOT NULL)), ',') AS est_blf,
           array_to_string(list_sort(list(DISTINCT r.centre) FILTER (WHERE r.centre IS NOT NULL)), ', ') AS centres,
           array_to_string(list_sort(list(DISTINCT r.category) FILTER (WHERE r.category IS NOT NULL)), ',')
               AS categories,
           max(r.season) AS cur_season, max(r.fin_year) AS cur_fin_year,
           min(r.season) AS prev_season, min(r.fin_year) AS prev_fin_year,
           any_value(n.from_sale) AS from_sale,
           CAST(CASE WHEN max(r.sale_seq) > 52 THEN max(r.sale_seq) - 52 ELSE max(r.sale_seq) END AS INTEGER)
               AS to_sale,
           any_value(n.cutoff_label) AS cutoff_label
    FROM ({SPEC_ROWS_BASE_SQL}) AS r JOIN ({_named_specs_sql()}) AS n USING (spec_id)
    GROUP BY n.report
    """


REPORT_HEADER_SQL = _header_sql()

REPORT_HEADER_WRAPPED_SQL = f"""
SELECT h.* FROM ({_header_sql()}) AS h
JOIN ({_named_specs_sql()}) AS n USING (report)
JOIN report_specs AS s USING (spec_id)
WHERE s.to_sale < s.from_sale
"""

HEADER_LINES_SQL = f"""
SELECT report, CAST(line_no AS INTEGER) AS line_no, text
FROM (
    SELECT report, UNNEST(range(1, 10)) AS line_no, UNNEST([
        'Area: ' || areas,
        'Est / Blf: ' || est_blf,
        'Centre: ' || centres,
        'Current Season: Season- ' || cur_season || ' FY- ' || cur_fin_year,
        'Previous Season: Season- ' || prev_season || ' FY- ' || prev_fin_year,
        'From Sale No: ' || from_sale,
        'Category: ' || categories,
        'To Sale No: ' || to_sale,
        'Cut Off Qty: ' || cutoff_label
    ]) AS text
    FROM ({_header_sql()}) AS h
) AS l
"""


def _status_sql() -> str:
    from saleboard.operators.segments import SPEC_ROWS_BASE_SQL

    return f"""
    SELECT n.report, n.report_order,
           CASE coalesce(p.k, 0) WHEN 2 THEN 'ok' WHEN 1 THEN 'missing_season' ELSE 'empty' END AS status,
           CAST(coalesce(p.k, 0) AS INTEGER) AS seasons_present
    FROM ({_named_specs_sql()}) AS n
    LEFT JOIN (
        SELECT spec_id, COUNT(DISTINCT season) AS k FROM ({SPEC_ROWS_BASE_SQL}) AS r
        WHERE garden IS NOT NULL GROUP BY spec_id
    ) AS p USING (spec_id)
    """


REPORT_STATUS_SQL = _status_sql()
