"""Parameters of the indicators and the shape of the canonical tables."""

from __future__ import annotations

from decimal import Decimal

# Sources of the canonical contract table: the register (A) and the open-data feed (B).
SOURCE_REGISTER = "A"
SOURCE_FEED = "B"

# Gross-to-net divisors: works carry 10% VAT, everything else 21%.
VAT_WORKS = Decimal("1.10")
VAT_OTHER = Decimal("1.21")

# Net legal limits of minor contracts: works 40,000, everything else 15,000.
LIMIT_WORKS = Decimal("40000.00")
LIMIT_OTHER = Decimal("15000.00")

# Award years kept by the period filter, both ends included.
FIRST_YEAR = 2023
LAST_YEAR = 2025

# Code and label given to descriptions that no rule matches.
UNCLASSIFIED_CODE = "99999999"
UNCLASSIFIED_LABEL = "Sin clasificar"

# Feed filter: the minor procedure, the annulled outcome and the award-date range [start, end).
MINOR_PROCEDURE = "Contracte menor"
ANNULLED_RESULT = "Anul·lat"
FEED_START = "2023-01-01"
FEED_END = "2026-01-01"

# Split detection: forward window length in days (the window holds d .. d + 30).
SPLIT_WINDOW_DAYS = 30

# Concentration minimums: (contracts, gross) per buyer and per sector; the high band starts above 0.25.
BUYER_MIN_ROWS, BUYER_MIN_TOTAL = 5, Decimal("50000")
SECTOR_MIN_ROWS, SECTOR_MIN_TOTAL = 10, Decimal("20000")
HHI_LOW, HHI_HIGH = 0.15, 0.25

# Price escalation: both means at least 5,000 and a rise strictly above 20%.
ESCALATION_MIN_AVG = Decimal("5000")
ESCALATION_MIN_RISE = Decimal("1.2")

# Buyer pattern for the first-to-last growth and matched totals of supplier profiles.
BUYER_PATTERN = "alcaldía"

# Report fallbacks for a missing buyer and a missing contract type.
NO_BUYER = "Sin órgano"
DEFAULT_TYPE = "Servicios"
WORKS_TYPE = "Obras"

# Buyer-name prefixes of district coordinators, tried in this order.
DISTRICT_PREFIXES = (
    "COORDINADOR DEL DISTRITO DE ",
    "COORDINADORA DEL DISTRITO DE ",
    "COORDINADOR/A DEL DISTRITO DE ",
)

# ingest_seq = batch_rank * 10^12 + sheet row (register); page_id * 10^6 + position (feed).
REGISTER_SEQ_BASE = 10**12
FEED_SEQ_BASE = 10**6

CONTRACT_COLUMNS = (
    "source", "contract_id", "ingest_seq", "buyer", "supplier_id", "supplier_name",
    "contract_type", "description", "tender_gross", "gross", "net", "award_date",
    "year", "cpv", "cpv_label", "sector",
)

CONTRACT_SCHEMA = (
    "source string, contract_id string, ingest_seq bigint, buyer string, supplier_id string, "
    "supplier_name string, contract_type string, description string, tender_gross decimal(18,2), "
    "gross decimal(18,2), net decimal(18,2), award_date date, year int, cpv string, "
    "cpv_label string, sector string"
)

MONEY = "decimal(18,2)"
WHOLE_EUROS = "decimal(18,0)"
