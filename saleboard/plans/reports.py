"""Report jobs: one league table, the six standard reports, and the pack.

A pack is every report definition produced together: the lot table is read
once with the union of the definitions' predicates pushed into the scan, each
row is tagged with every definition it qualifies for, and one aggregation
(grouping sets over (spec_id, garden) and (spec_id, season, fin_year)) feeds
all league tables, headers and statuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.operators import header as hdr
from saleboard.operators.league import league_from_pivot, season_pivot
from saleboard.operators.segments import tag_spec_rows
from saleboard.schema import HEADER_SCHEMA, PACK_SCHEMA, STATUS_SCHEMA, league_schema
from saleboard.sources.local import small_frame
from saleboard.spec import ReportSpec, pack_names, require_valid, runnable

KEYS = ["spec_id"]


def spec_info(spark: SparkSession, specs: list[ReportSpec]) -> DataFrame:
    """Small lookup: spec_id -> unique report name, pack order, first sale and
    cut-off label. Bounded by the number of definitions, so it is broadcast."""
    names = pack_names(specs)
    rows = [
        (s.spec_id, names[s.spec_id][0], names[s.spec_id][1], s.from_sale, s.cutoff_label) for s in specs
    ]
    info = small_frame(
        spark,
        rows, "spec_id int, report string, report_order int, from_sale int, cutoff_label string"
    )
    return F.broadcast(info)


def segment_values(specs: list[ReportSpec]) -> dict[str, list[str]]:
    """Every value a qualifying row can hold in each segment column."""
    return {
        "area": [v for s in specs for v in s.areas],
        "centre": [v for s in specs for v in s.centres],
        "category": [v for s in specs for v in s.categories],
        "est_blf": [v for s in specs for v in s.est_blf],
    }


def pack_pivot(lots: DataFrame, specs: list[ReportSpec], entity: str = "garden", header: bool = True) -> DataFrame:
    """The aggregate behind the pack: season sums per (spec, entity) and, with
    `header`, the header facts per (spec, season, fin_year), from one pass."""
    require_valid(specs)
    tagged = tag_spec_rows(lots, specs)
    if header:
        return hdr.pivot_with_header(tagged, KEYS, segment_values(specs), entity)
    return season_pivot(tagged, KEYS, entity)


def header_pivot(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """The header facts per (spec, season, fin_year), without season sums."""
    require_valid(specs)
    return hdr.header_facts(tag_spec_rows(lots, specs), KEYS, segment_values(specs))


def _league_rows(pivot: DataFrame) -> DataFrame:
    return pivot.filter(~F.col("is_header")) if "is_header" in pivot.columns else pivot


def pack_from_pivot(pivot: DataFrame, specs: list[ReportSpec], entity: str = "garden") -> DataFrame:
    league = league_from_pivot(_league_rows(pivot), KEYS, entity)
    info = spec_info(pivot.sparkSession, specs).select("spec_id", "report", "report_order")
    out = league.join(info, "spec_id").drop("spec_id")
    return out.select(*[f.name for f in league_schema(entity, with_order=True).fields])


def header_from_specs_pivot(
    pivot: DataFrame, specs: list[ReportSpec], pivot_specs: list[ReportSpec] | None = None
) -> DataFrame:
    """Headers of the definitions in `pivot` (built from `pivot_specs`, by
    default `specs`), named and placed as in the pack of `specs`."""
    info = spec_info(pivot.sparkSession, specs)
    values = segment_values(pivot_specs if pivot_specs is not None else specs)
    h = hdr.header_from_pivot(pivot, KEYS, values).join(info, "spec_id")
    return h.select(*[f.name for f in HEADER_SCHEMA.fields])


def status_from_pivot(pivot: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    info = spec_info(pivot.sparkSession, specs).select("spec_id", "report", "report_order")
    seasons = hdr.seasons_present(pivot, KEYS)
    joined = info.join(seasons, "spec_id", "left")
    n = F.coalesce(F.col("seasons_present"), F.lit(0)).cast("int")
    return joined.select("report", "report_order", hdr.status_of(n).alias("status"), n.alias("seasons_present"))


# The next four leave out definitions that cannot run; the others keep the names
# and places that they have among all definitions.


def report_pack(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """League tables of all definitions, tagged with unique names and pack order."""
    return pack_from_pivot(pack_pivot(lots, runnable(specs)[0], header=False), specs)


def report_status(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """A definition that cannot run is listed as empty."""
    return status_from_pivot(header_pivot(lots, runnable(specs)[0]), specs)


def report_header(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    able = runnable(specs)[0]
    return header_from_specs_pivot(header_pivot(lots, able), specs, able)


def report_header_lines(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    return hdr.header_lines(report_header(lots, specs))


def league_table(lots: DataFrame, spec: ReportSpec, entity: str = "garden", many: bool = False) -> DataFrame:
    """League table of one definition: report, position, row_kind, entity and
    the eight figures. The definition is checked before any lot is read. `many`
    is for entities that are too many for one task."""
    require_valid([spec])
    league = league_from_pivot(season_pivot(tag_spec_rows(lots, [spec]), KEYS, entity), KEYS, entity, many)
    return league.select(
        F.lit(spec.report_name).alias("report"),
        *[f.name for f in league_schema(entity).fields if f.name != "report"],
    )


def find_spec(specs: list[ReportSpec], spec_id: int) -> ReportSpec:
    for s in specs:
        if s.spec_id == spec_id:
            return s
    raise KeyError(f"unknown spec_id {spec_id}")


__all__ = [
    "HEADER_SCHEMA",
    "PACK_SCHEMA",
    "STATUS_SCHEMA",
    "find_spec",
    "header_from_specs_pivot",
    "header_pivot",
    "league_table",
    "pack_from_pivot",
    "pack_pivot",
    "report_header",
    "report_header_lines",
    "report_pack",
    "report_status",
    "spec_info",
    "status_from_pivot",
]
