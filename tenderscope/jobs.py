"""Named jobs over a data folder of landed tables.

Every function takes (spark, data_dir) and returns a DataFrame; `data_dir` holds the landed tables
register_rows, batches, rules, feed_pages and watchlist as Parquet. Jobs over "staged contracts" read
the one staged table that `stage_contracts` builds (or reuses) under the session's shared
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.functions.rules import load_rulebook, with_classification
from tenderscope.operators import cleaning, concentration, holdings, reviews, splitting, suppliers
from tenderscope.plans import loaders
from tenderscope.session import work_dir
from tenderscope.sources import feed as feed_source
from tenderscope.sources import register as register_source
from tenderscope.sources.staging import staged_table, state_folder, write_build
from tenderscope.sources.tables import input_fingerprint, read_table, table_path

CONTRACT_INPUTS = ("register_rows", "batches", "rules", "feed_pages")

# Version of the on-disk layout of stream state and sinks; a new layout never resumes an old one.
STREAM_LAYOUT = "layout-3"


def _saved(spark, data_dir, name: str, inputs: tuple[str, ...], build, schema: str) -> DataFrame:
    """A table written under the shared work folder, once for each state of its inputs."""
    return staged_table(spark, work_dir(spark, name, input_fingerprint(spark, data_dir, inputs)), build, schema)


def _state(spark, data_dir, name: str, inputs: tuple[str, ...]) -> str:
    """Folder of an incremental load's state; it belongs to the data folder and lasts as files are added."""
    place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:20]
    return state_folder(spark, work_dir(spark, name, STREAM_LAYOUT, place), [table_path(data_dir, n) for n in inputs])


# ---- landed inputs -------------------------------------------------------------------------------

def register_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_source.read_register_batches(read_table(spark, data_dir, "register_rows"),
                                                 read_table(spark, data_dir, "batches"))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.read_api_pages(read_table(spark, data_dir, "feed_pages"))


def rulebook(spark: SparkSession, data_dir: str):
    return load_rulebook(read_table(spark, data_dir, "rules"))


# ---- scans ---------------------------------------------------------------------------------------

def read_register_batches(spark, data_dir):
    return register_raw(spark, data_dir)


def read_api_pages(spark, data_dir):
    return feed_records(spark, data_dir)


def failed_feed_pages(spark, data_dir):
    return feed_source.failed_pages(read_table(spark, data_dir, "feed_pages"))


def union_batches(spark, data_dir):
    return register_source.union_batches(read_table(spark, data_dir, "register_rows"),
                                         read_table(spark, data_dir, "batches"))


# ---- cleaning steps ------------------------------------------------------------------------------

def conform_columns(spark, data_dir):
    return cleaning.conform_columns(register_raw(spark, data_dir), feed_records(spark, data_dir))


def clean_amounts(spark, data_dir):
    return cleaning.clean_amounts(register_raw(spark, data_dir))


def net_of_vat(spark, data_dir):
    return cleaning.net_of_vat(register_raw(spark, data_dir))


def coerce_numbers(spark, data_dir):
    return cleaning.coerce_numbers(feed_records(spark, data_dir))


def coerce_with_default(spark, data_dir):
    return cleaning.coerce_with_default(register_raw(spark, data_dir))


def parse_dates(spark, data_dir):
    return cleaning.parse_dates(register_raw(spark, data_dir), feed_records(spark, data_dir))


def filter_period(spark, data_dir, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR):
    from tenderscope.functions.dates import day_first_date
    raw = register_raw(spark, data_dir).withColumn("award_date", day_first_date("award_text"))
    dated = raw.withColumn("year", F.year("award_date"))
    return cleaning.filter_period(dated, first, last).select("batch", "fila", "contract_id", "award_date", "year")


def filter_eligible(spark, data_dir):
    from tenderscope.functions.dates import iso_date
    recs = feed_records(spark, data_dir).withColumn("award_date", iso_date("data_adjudicacio_contracte"))
    return cleaning.filter_eligible(recs).select("page_id", "pos", "codi_expedient", "award_date", "resultat")


def dedupe_first(spark, data_dir):
    typed = cleaning.clean_register(register_raw(spark, data_dir)).select(
        "contract_id", "batch", "batch_rank", "fila")
    return cleaning.dedupe_first(typed, count_col="n_copies").select("contract_id", "batch", "fila", "n_copies")


def classify_by_rules(spark, data_dir):
    raw = register_raw(spark, data_dir).select("batch", "fila", "description")
    out = with_classification(raw, "description", rulebook(spark, data_dir), prefix="code")
    return out.select("batch", "fila", "rule_no", "code", F.col("code_label").alias("label"))


# ---- loaders and the staged table -----------------------------------------------------------------

def _register_contracts(spark, data_dir) -> DataFrame:
    return loaders.prepare_register(register_raw(spark, data_dir), rulebook(spark, data_dir))


def prepare_register(spark, data_dir):
    """The cleaned register table, written and read back."""
    return _saved(spark, data_dir, "register_contracts", ("register_rows", "batches", "rules"),
                  lambda: _register_contracts(spark, data_dir), C.CONTRACT_SCHEMA)


def prepare_feed(spark, data_dir):
    """The cleaned feed table, written and read back; pages that failed are written next to it."""
    _saved(spark, data_dir, "failed_pages", ("feed_pages",), lambda: failed_feed_pages(spark, data_dir),
           "page_id bigint, fetched_at timestamp_ntz, success boolean, error string")
    return _saved(spark, data_dir, "feed_contracts", ("feed_pages",),
                  lambda: loaders.prepare_feed(feed_records(spark, data_dir)), C.CONTRACT_SCHEMA)


def build_contracts(spark, data_dir) -> DataFrame:
    return _register_contracts(spark, data_dir).unionByName(loaders.prepare_feed(feed_records(spark, data_dir)))


def stage_contracts(spark, data_dir, reuse: bool = True) -> DataFrame:
    """The staged contracts of both sources, partitioned by source and year, built once per input."""
    base = work_dir(spark, "staged_contracts", input_fingerprint(spark, data_dir, CONTRACT_INPUTS))
    return staged_table(spark, base, lambda: build_contracts(spark, data_dir), C.CONTRACT_SCHEMA,
                        partition_by=("source", "year"), reuse=reuse)


def contracts(spark, data_dir) -> DataFrame:
    return stage_contracts(spark, data_dir)


def fill_fallbacks(spark, data_dir):
    return cleaning.fill_fallbacks(contracts(spark, data_dir))


def assign_threshold(spark, data_dir):
    return cleaning.assign_threshold(contracts(spark, data_dir))


def code_division(spark, data_dir):
    from tenderscope.functions.codes import division
    rows = contracts(spark, data_dir).where(~F.col("cpv").eqNullSafe(C.UNCLASSIFIED_CODE))
    return rows.select("source", "ingest_seq", "cpv", division("cpv").alias("sector"))


def strip_prefixes(spark, data_dir):
    return suppliers.districts(contracts(spark, data_dir))


# ---- totals ----------------------------------------------------------------------------------------

def source_totals(spark, data_dir):
    return concentration.source_totals(contracts(spark, data_dir))


def counts_by_year(spark, data_dir):
    return concentration.counts_by_year(contracts(spark, data_dir))


def classification_coverage(spark, data_dir):
    return concentration.classification_coverage(contracts(spark, data_dir))


# ---- concentration ---------------------------------------------------------------------------------

def hhi_by_buyer(spark, data_dir):
    return concentration.hhi_by_buyer(contracts(spark, data_dir))


def hhi_by_buyer_year(spark, data_dir):
    return concentration.hhi_by_buyer_year(contracts(spark, data_dir))


def hhi_by_sector(spark, data_dir):
    return concentration.hhi_by_sector(contracts(spark, data_dir))


def hhi_bands(spark, data_dir):
    return concentration.hhi_bands(hhi_by_buyer(spark, data_dir))


def concentration_summary(spark, data_dir):
    return concentration.concentration_summary(hhi_by_buyer(spark, data_dir))


def label_sectors(spark, data_dir):
    c = contracts(spark, data_dir)
    return concentration.label_sectors(concentration.hhi_by_sector(c), c)


def compare_sectors(spark, data_dir):
    c = contracts(spark, data_dir)
    return concentration.compare_sectors(concentration.hhi_by_sector(c), c)


def rank_buyers(spark, data_dir, k: int = 20):
    return concentration.rank_buyers(hhi_by_buyer(spark, data_dir), k)


def rank_sectors(spark, data_dir):
    return concentration.rank_sectors(compare_sectors(spark, data_dir))


def top_suppliers_by_buyer(spark, data_dir, k: int = 3):
    c = contracts(spark, data_dir)
    return concentration.top_suppliers_by_buyer(c, concentration.hhi_by_buyer(c), k)


# ---- splitting -------------------------------------------------------------------------------------

def split_alerts(spark, data_dir):
    return splitting.split_alerts(contracts(spark, data_dir))


def alert_evidence(spark, data_dir):
    c = contracts(spark, data_dir)
    return splitting.alert_evidence(c, splitting.split_alerts(c))


def alert_members(spark, data_dir):
    c = contracts(spark, data_dir)
    return splitting.alert_members(c, splitting.split_alerts(c))


def alert_summary(spark, data_dir):
    return splitting.alert_summary(split_alerts(spark, data_dir))


def rank_alerts(spark, data_dir, k: int = 30):
    c = contracts(spark, data_dir)
    alerts = splitting.split_alerts(c)
    return splitting.rank_alerts(alerts, c, k)


def threshold_breaches(spark, data_dir):
    return splitting.threshold_breaches(contracts(spark, data_dir))


def alert_episodes(spark, data_dir):
    c = contracts(spark, data_dir)
    return splitting.alert_episodes(c, splitting.split_alerts(c, with_end=True))


# ---- suppliers -------------------------------------------------------------------------------------

def supplier_year_stats(spark, data_dir):
    return suppliers.supplier_year_stats(contracts(spark, data_dir))


def price_escalation(spark, data_dir):
    return suppliers.price_escalation(supplier_year_stats(spark, data_dir))


def first_last_growth(spark, data_dir, pattern: str = C.BUYER_PATTERN):
    return suppliers.first_last_growth(contracts(spark, data_dir), pattern)


def supplier_profile(spark, data_dir, pattern: str = C.BUYER_PATTERN):
    return suppliers.supplier_profile(contracts(spark, data_dir), pattern)


def supplier_buyer_rollup(spark, data_dir):
    return suppliers.supplier_buyer_rollup(contracts(spark, data_dir))


def watched_contracts(spark, data_dir) -> DataFrame:
    return suppliers.watchlist_contracts(contracts(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def watchlist_contracts(spark, data_dir):
    return watched_contracts(spark, data_dir).select(
        "source", "ingest_seq", "supplier_id", "contract_id", "award_date", "gross", "net")


def supplier_timeline(spark, data_dir):
    return suppliers.supplier_timeline(watched_contracts(spark, data_dir))


def threshold_timeline(spark, data_dir):
    return suppliers.threshold_timeline(watched_contracts(spark, data_dir))


def type_timeline(spark, data_dir, contract_type: str = C.WORKS_TYPE):
    return suppliers.type_timeline(watched_contracts(spark, data_dir), contract_type)


def supplier_name_variants(spark, data_dir):
    return suppliers.supplier_name_variants(contracts(spark, data_dir))


def cross_source_suppliers(spark, data_dir):
    return suppliers.cross_source_suppliers(contracts(spark, data_dir))


# ---- reviews -------------------------------------------------------------------------------------------

def registration_delays(spark, data_dir):
    return reviews.registration_delays(register_raw(spark, data_dir))


def contract_versions(spark, data_dir):
    return reviews.contract_versions(register_raw(spark, data_dir))


def recover_feed_awards(spark, data_dir):
    return loaders.recover_feed_awards(feed_records(spark, data_dir))


def recurring_needs(spark, data_dir):
    return reviews.recurring_needs(contracts(spark, data_dir))


def buyer_scorecard(spark, data_dir):
    """The full ranked list of concentrated buyers, written as a report section."""
    return _saved(spark, data_dir, "buyer_scorecard", CONTRACT_INPUTS, lambda: reviews.buyer_scorecard(contracts(spark, data_dir)),
                  "source string, buyer string, rank int, hhi double, n_contracts bigint, total decimal(18,0), n_suppliers bigint, "
                  "n_breaches bigint, n_alert_contracts bigint, alert_net decimal(18,2), alert_share double")


def watchlist_dossier(spark, data_dir):
    """The case files of suppliers under review, written as a report section."""
    def build():
        return reviews.watchlist_dossier(contracts(spark, data_dir), read_table(spark, data_dir, "watchlist"))
    return _saved(spark, data_dir, "watchlist_dossier", (*CONTRACT_INPUTS, "watchlist"), build,
                  "supplier_id string, source string, notes array<string>, names array<string>, n_contracts bigint, "
                  "total decimal(18,2), max_net decimal(18,2), first_award date, last_award date, growth_pct double, "
                  "n_breaches bigint, n_alerts bigint, max_excess decimal(18,2)")


def alert_changes(spark, data_dir):
    """Split alerts that the newest register batch made new, changed or ended."""
    from tenderscope.operators.changes import alert_changes as changes
    return changes(prepare_register(spark, data_dir), read_table(spark, data_dir, "batches"))


def invitation_circles(spark, data_dir):
    """Suppliers that win contracts to which their partners were invited, and the other way round."""
    from tenderscope.operators.networks import invitation_circles as circles
    return circles(register_raw(spark, data_dir))


def public_release(spark, data_dir):
    """The contracts with private suppliers masked, written for publication.

    Pseudonyms depend on the session's setting `spark.tenderscope.releaseSecret`. Without it a secret is drawn for this
    release alone, and its pseudonyms cannot be linked with those of any other release.
    """
    from tenderscope.operators.release import public_release as release
    secret = spark.conf.get("spark.tenderscope.releaseSecret", None) or secrets.token_hex(32)
    path = write_build(release(contracts(spark, data_dir), secret), work_dir(spark, "public_release"))
    return spark.read.parquet(path)


def concurrent_contracts(spark, data_dir):
    """The most contracts, and the most money, that a supplier holds on one day with one buyer."""
    durations = holdings.landed_durations(register_raw(spark, data_dir), feed_records(spark, data_dir))
    return holdings.concurrent_contracts(contracts(spark, data_dir), durations)


def last_award_elsewhere(spark, data_dir):
    """Each award beside its supplier's last earlier one of the same sector from the other source."""
    return holdings.last_award_elsewhere(contracts(spark, data_dir))


def spending_cube(spark, data_dir):
    """Contracts, spending and suppliers for every combination of source, year, sector and type, from the stored cube."""
    from tenderscope.plans.cube import SpendingCube
    place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:20]
    cube = SpendingCube(spark, work_dir(spark, "spending_cube", place))
    cube.add(contracts(spark, data_dir))
    return cube.totals()


# ---- data quality ----------------------------------------------------------------------------------

def load_audit(spark, data_dir):
    from tenderscope.operators.quality import load_audit as audit
    return audit(register_raw(spark, data_dir), read_table(spark, data_dir, "batches"))


def quarantine_register_rows(spark, data_dir):
    """Unreadable amounts and dates, written as the quarantine table."""
    from tenderscope.operators.quality import quarantine_register_rows as quarantine
    return _saved(spark, data_dir, "register_quarantine", ("register_rows", "batches"),
                  lambda: quarantine(register_raw(spark, data_dir)),
                  "batch string, fila bigint, contract_id string, field string, raw string")


def register_value_profile(spark, data_dir):
    from tenderscope.operators.quality import register_value_profile as profile
    return profile(register_raw(spark, data_dir))


# ---- sketches --------------------------------------------------------------------------------------

def approx_distinct_suppliers(spark, data_dir):
    from tenderscope.operators.sketches import approx_distinct_suppliers as distinct
    return distinct(contracts(spark, data_dir))


def approx_value_quantiles(spark, data_dir):
    from tenderscope.operators.sketches import approx_value_quantiles as quantiles
    return quantiles(contracts(spark, data_dir))


def approx_heavy_suppliers(spark, data_dir):
    from tenderscope.operators.sketches import approx_heavy_suppliers as heavy
    return heavy(contracts(spark, data_dir))


# ---- the run, the headline and the exports ---------------------------------------------------------

def headline_stats(spark, data_dir):
    from tenderscope.plans.analysis import headline_stats as headline
    c = contracts(spark, data_dir)
    return headline(c, concentration.hhi_by_buyer(c), splitting.split_alerts(c))


def run_analysis(spark, data_dir, reuse: bool = False):
    """Every indicator table written as Parquet; returns the manifest (name, path, format, n_rows)."""
    from tenderscope.plans.analysis import MANIFEST_SCHEMA
    from tenderscope.plans.analysis import run_analysis as run
    inputs = (*CONTRACT_INPUTS, "watchlist")
    base = work_dir(spark, "analysis_runs", input_fingerprint(spark, data_dir, inputs))
    build = lambda: run(spark, contracts(spark, data_dir), read_table(spark, data_dir, "watchlist"), work_dir(spark, "analysis"))
    return staged_table(spark, base, build, MANIFEST_SCHEMA, reuse=reuse)


def _analysis(spark, data_dir) -> dict[str, DataFrame]:
    """The tables of the last run over these inputs; runs the analysis if there is none."""
    from tenderscope.plans.analysis import saved_tables
    return saved_tables(spark, run_analysis(spark, data_dir, reuse=True))


def export_report_sections(spark, data_dir):
    """Each report section as its own JSON dataset; returns the manifest."""
    from tenderscope.plans.analysis import export_report_sections as export
    return export(spark, _analysis(spark, data_dir), work_dir(spark, "report"))


def publish_report(spark, data_dir):
    """The report published as one JSON dataset per section; returns the manifest."""
    return export_report_sections(spark, data_dir)


def export_tables_csv(spark, data_dir):
    """Cleaned contracts and every indicator table as headed UTF-8 CSV; returns the manifest."""
    from tenderscope.plans.analysis import export_csv
    return export_csv(spark, {"contracts": contracts(spark, data_dir), **_analysis(spark, data_dir)}, work_dir(spark, "csv"))


def read_exported_csv(spark, data_dir):
    """The contracts exported as CSV and read back with their declared schema (equal to the staged contracts)."""
    from tenderscope.plans.analysis import export_csv, read_csv
    manifest = export_csv(spark, {"contracts": contracts(spark, data_dir)}, work_dir(spark, "csv"))
    return read_csv(spark, manifest.first()["path"], C.CONTRACT_SCHEMA)


# ---- incremental loads -----------------------------------------------------------------------------

def merge_register_batch(spark, data_dir):
    """Merge the landed rows that the register state lacks, then publish source A."""
    from tenderscope.plans import incremental
    base = _state(spark, data_dir, "register_state", ("register_rows",))
    incremental.merge_landed_rows(spark, base, read_table(spark, data_dir, "register_rows"),
                                  read_table(spark, data_dir, "batches"))
    return incremental.published_register(spark, base, rulebook(spark, data_dir))


def append_feed_pages(spark, data_dir):
    """Apply the landed pages to the staged feed (already applied pages are skipped); returns the table."""
    from tenderscope.plans import incremental
    base = _state(spark, data_dir, "feed_appends", ("feed_pages",))
    incremental.append_feed_pages(spark, base, read_table(spark, data_dir, "feed_pages"))
    return incremental.feed_table(spark, base, C.CONTRACT_SCHEMA)


# ---- streams ---------------------------------------------------------------------------------------

def _as_glob(path: str) -> str:
    """A pattern that matches just `path`; a stream needs one to read a single file."""
    return f"{path[:-1]}[{path[-1]}]"


def _register_stream(spark, data_dir, name):
    from tenderscope.streaming.register import RegisterStream
    rows_path = table_path(data_dir, "register_rows")
    schema = spark.read.parquet(rows_path).schema
    # Rows are matched with `batches` as they are read, and are read once: another `batches` needs another state.
    name = f"{name}/{input_fingerprint(spark, data_dir, ('batches',))}"
    return RegisterStream(spark, _as_glob(rows_path), schema, read_table(spark, data_dir, "batches"),
                          _state(spark, data_dir, name, ("register_rows",)), rulebook(spark, data_dir))


def stream_register_load(spark, data_dir):
    """Register rows read as a stream; the kept row per contract id lives in streaming state."""
    stream = _register_stream(spark, data_dir, "register_load")
    stream.run()
    # The cleaned contracts are written, so readers need not clean the kept rows again.
    path = write_build(stream.contracts(), f"{stream.base}/contracts")
    return spark.read.schema(C.CONTRACT_SCHEMA).parquet(path)


def stream_split_alerts(spark, data_dir):
    """Split alerts of source A kept current as register rows stream in, late rows included."""
    from tenderscope.streaming.register import alert_keys
    stream = _register_stream(spark, data_dir, "split_alerts")
    schema = ("source string, supplier_id string, supplier_name string, contract_type string, buyer string, "
              "window_start date, n_contracts bigint, window_net decimal(18,2), threshold decimal(18,2), "
              "excess decimal(18,2)")
    alerts = stream.maintain("alerts", alert_keys(), splitting.split_alerts, schema)
    stream.run()
    return alerts.result()


def stream_hhi_by_buyer(spark, data_dir):
    """Buyer concentration of source A kept current as register rows stream in."""
    from tenderscope.streaming.register import buyer_keys
    stream = _register_stream(spark, data_dir, "hhi_by_buyer")
    schema = ("source string, buyer string, hhi double, n_contracts bigint, total decimal(18,2), "
              "n_suppliers bigint")
    hhi = stream.maintain("hhi", buyer_keys(), concentration.hhi_by_buyer, schema)
    stream.run()
    return hhi.result()


def stream_feed_pages(spark, data_dir):
    """API pages read as a stream into source-B contracts, each page once."""
    from tenderscope.streaming.feed import FeedStream
    pages_path = table_path(data_dir, "feed_pages")
    stream = FeedStream(spark, _as_glob(pages_path), spark.read.parquet(pages_path).schema,
                        _state(spark, data_dir, "feed_stream", ("feed_pages",)))
    stream.run()
    return stream.contracts()


def award_bursts(spark, data_dir):
    """Awards to one supplier in quick succession, kept current as feed pages arrive."""
    from tenderscope.streaming.feed import BurstStream
    pages_path = table_path(data_dir, "feed_pages")
    stream = BurstStream(spark, _as_glob(pages_path), spark.read.parquet(pages_path).schema,
                         _state(spark, data_dir, "award_bursts", ("feed_pages",)))
    stream.run()
    return stream.bursts()


# ---- entities and the learned model ----------------------------------------------------------------

def supplier_name_resolution(spark, data_dir):
    from tenderscope.operators.resolution import supplier_entities
    return supplier_entities(contracts(spark, data_dir))


def learned_category_model(spark, data_dir):
    from tenderscope.operators.categories import learned_category_model as model
    return model(contracts(spark, data_dir))
