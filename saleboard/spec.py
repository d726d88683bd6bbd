"""Report definitions.

A report is a market segment (accepted areas, centres, categories and estate
types), a current and a previous season, a window of sales in season order and
a quantity cut-off for ranking. Definitions live in a small table
(`report_specs`); the six standard reports are also available as constants.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.functions.seasons import sale_sequence_of
from saleboard.schema import SPEC_SCHEMA
from saleboard.sources.local import small_frame

@dataclass(frozen=True)
class ReportSpec:
    spec_id: int
    report_name: str
    areas: tuple[str, ...]
    centres: tuple[str, ...]
    categories: tuple[str, ...]
    est_blf: tuple[str, ...]
    cur_season: int
    prev_season: int
    from_sale: int
    to_sale: int
    cutoff: Decimal
    cutoff_label: str

    @property
    def seasons(self) -> tuple[int, ...]:
        return tuple(dict.fromkeys([self.cur_season, self.prev_season]))

    @property
    def seq_lo(self) -> int:
        return sale_sequence_of(self.from_sale)

    @property
    def seq_hi(self) -> int:
        return sale_sequence_of(self.to_sale)

    @property
    def wraps(self) -> bool:
        return self.to_sale is not None and self.from_sale is not None and self.to_sale < self.from_sale

    def as_row(self) -> tuple:
        return (
            self.spec_id,
            self.report_name,
            list(self.areas),
            list(self.centres),
            list(self.categories),
            list(self.est_blf),
            self.cur_season,
            self.prev_season,
            self.from_sale,
            self.to_sale,
            Decimal(self.cutoff),
            self.cutoff_label,
        )


def _preset(spec_id, name, areas, centres, categories, est_blf, cutoff="10000", label="10000"):
    return ReportSpec(
        spec_id=spec_id,
        report_name=name,
        areas=tuple(areas),
        centres=tuple(centres),
        categories=tuple(categories),
        est_blf=tuple(est_blf),
        cur_season=2025,
        prev_season=2024,
        from_sale=14,
        to_sale=21,
        cutoff=Decimal(cutoff),
        cutoff_label=label,
    )


# The six standard reports, in pack order: segment lists, seasons 2025 against
# 2024, sales 14 to 21, and the cut-off in kg (CA TP ranks any positive
# quantity, printed as 0).
AS_EST = _preset(1, "AS EST", ["AS"], ["KOL", "GUW"], ["CTC"], ["EST"])
AS_BLF = _preset(2, "AS BLF", ["AS"], ["KOL", "GUW"], ["CTC"], ["BLF"])
DO_EST = _preset(3, "DO EST", ["DO", "TR"], ["KOL", "SIL"], ["CTC"], ["EST"])
DO_BLF = _preset(4, "DO BLF", ["DO", "TR"], ["KOL", "SIL"], ["CTC"], ["BLF"])
CA_TP = _preset(5, "CA TP", ["CA", "TP"], ["KOL", "GUW"], ["CTC"], ["EST", "BLF"], "0.001", "0")
AS_ORTH = _preset(6, "AS ORTH", ["AS"], ["KOL", "GUW"], ["ORTHODOX"], ["EST", "BLF"])

PRESETS = (AS_EST, AS_BLF, DO_EST, DO_BLF, CA_TP, AS_ORTH)


def specs_frame(spark: SparkSession, specs: list[ReportSpec] | tuple[ReportSpec, ...]) -> DataFrame:
    """A definitions table built from constants, with the stored table's schema."""
    return small_frame(spark, [s.as_row() for s in specs], SPEC_SCHEMA)


def collect_specs(specs: DataFrame) -> list[ReportSpec]:
    """The report definitions in spec_id order. They are configuration, written
    by people, and become literal conditions of the lot scan."""
    out = []
    for r in specs.orderBy("spec_id").collect():
        out.append(
            ReportSpec(
                spec_id=r["spec_id"],
                report_name=r["report_name"],
                areas=tuple(r["areas"] or ()),
                centres=tuple(r["centres"] or ()),
                categories=tuple(r["categories"] or ()),
                est_blf=tuple(r["est_blf"] or ()),
                cur_season=r["cur_season"],
                prev_season=r["prev_season"],
                from_sale=r["from_sale"],
                to_sale=r["to_sale"],
                cutoff=r["cutoff"],
                cutoff_label=r["cutoff_label"],
            )
        )
    return out


# Problem codes of a report definition, in sorted order.
SPEC_PROBLEMS = ("cutoff", "empty_list", "name", "sale_range", "same_season")


def problem_codes() -> Column:
    """The sorted codes of the checks that a definition's row fails. Each check
    stands on its own.

    empty_list  a segment list is null, empty or holds a null
    same_season current and previous season are equal, or either is null
    sale_range  first or last sale is null or outside 1-53
    cutoff      the cut-off is null or negative
    name        the report name is null or blank
    """

    def bad_list(c):
        return F.col(c).isNull() | (F.size(c) == 0) | F.exists(c, lambda x: x.isNull())

    def bad_sale(c):
        return F.col(c).isNull() | ~F.col(c).between(1, 53)

    checks = {
        "cutoff": F.col("cutoff").isNull() | (F.col("cutoff") < 0),
        "empty_list": bad_list("areas") | bad_list("centres") | bad_list("categories") | bad_list("est_blf"),
        "name": F.col("report_name").isNull() | (F.trim(F.col("report_name")) == ""),
        "sale_range": bad_sale("from_sale") | bad_sale("to_sale"),
        "same_season": F.col("cur_season").isNull()
        | F.col("prev_season").isNull()
        | (F.col("cur_season") == F.col("prev_season")),
    }
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in sorted(checks.items())])
    return F.filter(codes, lambda x: x.isNotNull())


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per definition: its problem codes, and whether it is valid."""
    problems = problem_codes()
    return specs.select(
        "spec_id",
        "report_name",
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
    )


def problems_of(spec: ReportSpec) -> list[str]:
    """The same checks as `validate_specs`, for a definition held on the driver."""
    out = []
    if spec.cutoff is None or spec.cutoff < 0:
        out.append("cutoff")
    lists = (spec.areas, spec.centres, spec.categories, spec.est_blf)
    if any(lst is None or len(lst) == 0 or any(v is None for v in lst) for lst in lists):
        out.append("empty_list")
    if spec.report_name is None or spec.report_name.strip() == "":
        out.append("name")
    if any(s is None or not 1 <= s <= 53 for s in (spec.from_sale, spec.to_sale)):
        out.append("sale_range")
    if spec.cur_season is None or spec.prev_season is None or spec.cur_season == spec.prev_season:
        out.append("same_season")
    return out


def require_valid(specs: list[ReportSpec]) -> None:
    """Refuse to run any report when a definition is broken."""
    bad = {s.spec_id: problems_of(s) for s in specs}
    bad = {k: v for k, v in bad.items() if v}
    if bad:
        raise ValueError(f"invalid report definitions: {bad}")


def runnable(specs: list[ReportSpec]) -> tuple[list[ReportSpec], list[tuple[int, str, list[str]]]]:
    """The definitions that can run, and (spec_id, report_name, problem codes)
    of the others."""
    bad = [(s.spec_id, s.report_name, found) for s in specs if (found := problems_of(s))]
    return [s for s in specs if not problems_of(s)], bad


def unique_report_names(names: list[str | None]) -> list[str | None]:
    """Pack names in spec order: a name already taken gets '_copy' appended,
    repeatedly, until it differs from every name assigned before it. A missing
    name stays missing."""
    taken: set[str] = set()
    out = []
    for name in names:
        if name is None:
            out.append(None)
            continue
        candidate = name
        while candidate in taken:
            candidate = candidate + "_copy"
        taken.add(candidate)
        out.append(candidate)
    return out


def pack_names(specs: list[ReportSpec]) -> dict[int, tuple[str, int]]:
    """spec_id -> (unique report name, report_order from 1), in spec_id order.
    Definitions that cannot run keep their name and place too, so that mending
    one of them later renames no other report."""
    ordered = sorted(specs, key=lambda s: s.spec_id)
    names = unique_report_names([s.report_name for s in ordered])
    return {s.spec_id: (n, i + 1) for i, (s, n) in enumerate(zip(ordered, names))}


# Plain-SQL statement (DuckDB dialect, over report_specs) of `validate_specs`.
SPEC_VALIDATION_SQL = """
SELECT spec_id, report_name, problems, len(problems) = 0 AS valid
FROM (
    SELECT spec_id, report_name,
        list_filter([
            CASE WHEN cutoff IS NULL OR cutoff < 0 THEN 'cutoff' END,
            CASE WHEN areas IS NULL OR len(areas) = 0 OR list_contains(list_transform(areas, lambda x: x IS NULL), true)
                   OR centres IS NULL OR len(centres) = 0 OR list_contains(list_transform(centres, lambda x: x IS NULL), true)
                   OR categories IS NULL OR len(categories) = 0
                   OR list_contains(list_transform(categories, lambda x: x IS NULL), true)
                   OR est_blf IS NULL OR len(est_blf) = 0 OR list_contains(list_transform(est_blf, lambda x: x IS NULL), true)
                 THEN 'empty_list' END,
            CASE WHEN report_name IS NULL OR trim(report_name) = '' THEN 'name' END,
            CASE WHEN from_sale IS NULL OR to_sale IS NULL OR from_sale NOT BETWEEN 1 AND 53
                   OR to_sale NOT BETWEEN 1 AND 53 THEN 'sale_range' END,
            CASE WHEN cur_season IS NULL OR prev_season IS NULL OR cur_season = prev_season THEN 'same_season' END
        ], lambda x: x IS NOT NULL) AS problems
    FROM report_specs
) AS p
"""
