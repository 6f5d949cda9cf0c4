"""Default dimensions of the outage ageing reports.

All operators take these as parameters; the values here are the defaults a
report job uses when nothing else is given.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AgeBucket:
    """A half-open age range ``[lower, upper)`` in hours and its labels."""

    label: str
    lower: float
    upper: float
    slug: str


# Age buckets in rank order (rank 0 is the freshest outage).  The ranges are
# half-open despite the labels: exactly 1 hour is ">1Hrs", exactly 24 is ">24Hrs".
AGE_BUCKETS: tuple[AgeBucket, ...] = (
    AgeBucket("<1Hrs", 0.0, 1.0, "lt1h"),
    AgeBucket(">1Hrs", 1.0, 4.0, "gt1h"),
    AgeBucket(">4Hrs", 4.0, 12.0, "gt4h"),
    AgeBucket(">12Hrs", 12.0, 24.0, "gt12h"),
    AgeBucket(">24Hrs", 24.0, float("inf"), "gt24h"),
)
BUCKET_LABELS: tuple[str, ...] = tuple(b.label for b in AGE_BUCKETS)

# Technologies: the source sheet names, the pair that merges, and the merged tag.
SOURCE_TECHS: tuple[str, ...] = ("2G", "4G", "5G")
MERGE_PAIR: tuple[str, str] = ("2G", "4G")
MERGED_TECH = "2G+4G"
# Report blocks run in this order, which is not alphabetical.
REPORT_TECHS: tuple[str, ...] = ("2G", "4G", "5G", "2G+4G")
TECH_SLUGS: dict[str, str] = {"2G": "t2g", "4G": "t4g", "5G": "t5g", "2G+4G": "t2g4g"}

# The zone text that marks an outage with no zone.
NOZONE = "NOZONE"

# Column headers a technology sheet must carry (after stripping), and the id header.
REQUIRED_HEADERS: tuple[str, ...] = ("ZONE", "SITE/SECTOR", "AGEING in Hrs")
ID_HEADER = "NSS_ID"

# Cell texts a spreadsheet reader treats as missing values (exact match).
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The 29 Unicode white-space characters stripped from zone, type and header
# texts: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE: str = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


@dataclass(frozen=True)
class ReportDefinition:
    """One cross-tab: which rows it takes and how it counts them.

    ``asset_types`` of ``None`` keeps every asset type.  ``nozone_only``
    selects the rows whose zone is the ``NOZONE`` sentinel instead of the
    mapped zones.  A report whose types are exactly ``("SITE",)`` counts
    distinct site ids and is the one the 2G+4G merge applies to.
    """

    name: str
    asset_types: tuple[str, ...] | None
    nozone_only: bool
    title: str

    @property
    def counts_distinct_ids(self) -> bool:
        return self.asset_types == ("SITE",)


# The four standard reports, in output order.
REPORTS: tuple[ReportDefinition, ...] = (
    ReportDefinition("Site", ("SITE",), False, "Sites down (distinct ids)"),
    ReportDefinition("Sector", ("SECTOR",), False, "Sectors down (rows)"),
    ReportDefinition("Small Cell", ("SMALL CELL",), False, "Small cells down (rows)"),
    ReportDefinition("No Zone", None, True, "Outages without a zone (rows)"),
)
REPORT_NAMES: tuple[str, ...] = tuple(r.name for r in REPORTS)

# Names of archived report sheets.
REPORT_SHEETS: tuple[str, ...] = REPORT_NAMES


def value_columns() -> list[str]:
    """The 24 count columns of a report line, block by block."""
    cols: list[str] = []
    for tech in REPORT_TECHS:
        slug = TECH_SLUGS[tech]
        cols.extend(f"{slug}_{b.slug}" for b in AGE_BUCKETS)
        cols.append(f"{slug}_total")
    return cols


def total_columns() -> list[str]:
    return [f"{TECH_SLUGS[t]}_total" for t in REPORT_TECHS]


VALUE_COLUMNS: tuple[str, ...] = tuple(value_columns())
TOTAL_COLUMNS: tuple[str, ...] = tuple(total_columns())
