"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``NAME.parquet``
(``grid_cells``, ``archive_files``, ``landed_places``, ``search_seeds``,
``survey_areas``). Jobs with side effects (snapshots, exports, stream
checkpoints) write below the session's checkpoint folder
(:func:`canvass.session.checkpoint_root`).

The clock and report parameters below are fixed so results are
reproducible; a deployment passes its own to the underlying operators.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.numeric import wall_clock
from canvass.operators import anomaly, areas, cover, timeline
from canvass.operators import dedupe as D
from canvass.operators import grid as G
from canvass.operators import history as H
from canvass.operators import leads as L
from canvass.operators import marts as M
from canvass.operators import quality as Q
from canvass.operators import search
from canvass.operators import staging as S
from canvass.plans import crawl
from canvass.plans.daily import run_daily
from canvass.plans.ingest import ArchiveLoader
from canvass.plans.publish import publish_layers as publish
from canvass.plans.quarantine import judged_leads
from canvass.plans.quarantine import quarantine_and_export as export_accepted
from canvass.session import checkpoint_root, durable, state_dir, table_path, work_dir
from canvass.sources import archive as A
from canvass.sources import tables as T
from canvass.sources.export import export_csv
from canvass.sources.snapshots import SnapshotTable, path_exists
from canvass.streaming import archive_stream as AS
from canvass.streaming import load_stream as LS
from canvass.streaming import runner

log = logging.getLogger(__name__)

# Clock and report parameters of the jobs below.
NOW = dt.datetime(2027, 1, 1, 0, 0, 0)
AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)
DELTA_T1 = dt.datetime(2026, 6, 1, 0, 0, 0)
DELTA_T2 = dt.datetime(2026, 9, 1, 0, 0, 0)
EXPORT_DATE = dt.date(2027, 1, 1)
STALE_DAYS = 90
REFRESH_DAYS = 30


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.leads_from_raw(T.landed_places(spark, data_dir))


# -- staging and leads --------------------------------------------------------

def stage_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_places(T.landed_places(spark, data_dir))


def parse_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.address_parts(T.landed_places(spark, data_dir))


def extract_pincode(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.address_pincodes(T.landed_places(spark, data_dir))


def full_state_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.address_full_states(T.landed_places(spark, data_dir))


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.phone_checks(T.landed_places(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_places(L.latest_documents(T.landed_places(spark, data_dir)))


def build_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _leads(spark, data_dir)


def priority_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.tier_pairs(T.landed_places(spark, data_dir))


def call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.call_list(_leads(spark, data_dir))


def top_leads_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.top_per_group(L.call_list(_leads(spark, data_dir)), "area", 5)


# -- marts ----------------------------------------------------------------------

def leads_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.leads_by_area(_leads(spark, data_dir))


def lead_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.lead_totals(_leads(spark, data_dir))


def type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.type_breakdown(_leads(spark, data_dir))


def coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.coverage_stats(_leads(spark, data_dir))


def rank_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rank_areas(M.leads_by_area(_leads(spark, data_dir)))


def tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tier_calibration(_leads(spark, data_dir))


def approx_tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_tier_calibration(_leads(spark, data_dir))


def approx_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_areas(_leads(spark, data_dir), 20)


def area_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.area_tier_rollup(_leads(spark, data_dir))


# -- archive ----------------------------------------------------------------------

def list_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.list_archive(T.archive_listing(spark, data_dir))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.read_archive(T.archive_listing(spark, data_dir))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's bad files to the quarantine table and return it."""
    table = SnapshotTable(spark, state_dir(spark, "bad_files", data_dir))
    return table.read(table.write(A.quarantine_bad_files(T.archive_listing(spark, data_dir))))


# -- grid ---------------------------------------------------------------------------

def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = G.place_points(T.landed_places(spark, data_dir))
    return G.assign_cells(pts).select("place_id", "latitude", "longitude", "q", "r", "cell_id")


def cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.places_per_cell(G.assign_cells(G.place_points(T.landed_places(spark, data_dir))))


def grid_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.grid_disk(T.search_seeds(spark, data_dir)).select("seed_name", "cell_id", "q", "r", "steps")


def cover_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.cover_seeds(T.search_seeds(spark, data_dir))


def cover_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.cover_polygon(T.survey_areas(spark, data_dir))


# -- search planning and archive yield -----------------------------------------------

def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_requests(T.grid_cells(spark, data_dir))


def plan_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.plan_crawl(T.grid_cells(spark, data_dir), T.archive_listing(spark, data_dir))


def pending_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.pending_cells(T.grid_cells(spark, data_dir), T.archive_listing(spark, data_dir))


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.crawl_progress(T.grid_cells(spark, data_dir), T.archive_listing(spark, data_dir))


def refresh_due_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.refresh_due_cells(T.grid_cells(spark, data_dir),
                                       T.archive_listing(spark, data_dir), NOW, REFRESH_DAYS)


def _known_places(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = S.stage_places(L.latest_documents(T.landed_places(spark, data_dir)))
    return latest.where(F.col("place_id").isNotNull() & F.col("business_type").isNotNull()
                        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def nearby_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.nearby_search(search.search_requests(T.grid_cells(spark, data_dir)),
                           _known_places(spark, data_dir))


def unreached_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.unreached_places(_known_places(spark, data_dir), T.grid_cells(spark, data_dir),
                                      T.archive_listing(spark, data_dir))


def cap_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.cap_saturation(T.archive_listing(spark, data_dir))


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_yield(T.archive_listing(spark, data_dir))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.approx_distinct_places(T.archive_listing(spark, data_dir))


def cell_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.cell_overlap(T.archive_listing(spark, data_dir))


# -- load history -------------------------------------------------------------------

def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_with_raw(T.landed_places(spark, data_dir))


def leads_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.leads_as_of(T.landed_places(spark, data_dir), AS_OF).select(
        "place_id", "priority_tier", "has_phone", "business_status", "ingested_at")


def call_list_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.call_list_delta(T.landed_places(spark, data_dir), DELTA_T1, DELTA_T2)


def place_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.place_change_log(_staged(spark, data_dir))


def new_leads_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.new_leads_by_day(_staged(spark, data_dir))


def closed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.closed_leads(_staged(spark, data_dir))


def stale_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.stale_places(_staged(spark, data_dir), NOW, STALE_DAYS)


def upsert_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every landed load into a fresh versioned raw table and read it back."""
    table = SnapshotTable(spark, work_dir(spark, "raw_places"))
    table.write(H.replay_loads(T.landed_places(spark, data_dir)))
    return table.read()


# -- duplicates ---------------------------------------------------------------------

def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dedupe_by_key(A.read_archive(T.archive_listing(spark, data_dir)))


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.shared_phones(_leads(spark, data_dir))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return D.duplicate_listing_clusters(_leads(spark, data_dir))


# -- quality --------------------------------------------------------------------------

def validate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_raw(T.landed_places(spark, data_dir), NOW)


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_staging(S.stage_places(T.landed_places(spark, data_dir)))


def validate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_leads(_leads(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_freshness(T.landed_places(spark, data_dir), NOW)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.not_null_violations(T.landed_places(spark, data_dir))


# -- export ---------------------------------------------------------------------------

def export_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the call list CSV for :data:`EXPORT_DATE` and return its rows."""
    calls = L.call_list(_leads(spark, data_dir))
    calls = durable(calls)
    export_csv(calls, state_dir(spark, "exports", data_dir), EXPORT_DATE, sort_by="rank")
    return calls


# -- streams ----------------------------------------------------------------------------
#
# Each stream job follows the files of its table and keeps facts, state and
# checkpoints in its state folder. A later run over the same table processes
# only the files that are new since then, and a stopped run continues. A table
# that is a single file is read afresh once the file was replaced.

def _follow(spark: SparkSession, data_dir: str, table: str, name: str):
    """The job's state folder and the stream of the table's files."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    path = table_path(data_dir, table)
    version = runner.file_version(spark, path)
    return state_dir(spark, name, data_dir, version), T.typed(runner.table_stream(spark, path), table)


def _file_facts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    state, stream = _follow(spark, data_dir, "archive_files", name)
    facts = AS.file_facts(stream)
    runner.append_to_files(facts, f"{state}/facts", f"{state}/checkpoints/facts")
    return AS.distinct_facts(spark.read.schema(facts.schema).parquet(f"{state}/facts"))


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run day and type counts of the files that have arrived."""
    return AS.arrival_counts(_file_facts(spark, data_dir, "file_arrivals"))


def stream_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.late_files(_file_facts(spark, data_dir, "late_files"))


def stream_new_places(spark: SparkSession, data_dir: str) -> DataFrame:
    state, stream = _follow(spark, data_dir, "archive_files", "new_places")
    sightings = AS.first_sightings(stream)
    runner.upsert_epochs(sightings, f"{state}/sightings", f"{state}/checkpoints/sightings")
    updates = runner.read_epochs(spark, f"{state}/sightings", sightings.schema)
    return AS.resolve_sightings(updates)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load counts of the rows that have arrived."""
    state, stream = _follow(spark, data_dir, "landed_places", "load_monitor")
    facts = LS.load_facts(stream)
    runner.append_to_files(facts, f"{state}/facts", f"{state}/checkpoints/facts")
    return LS.load_report(spark.read.schema(facts.schema).parquet(f"{state}/facts"))


# -- loads, publishing and the daily run ------------------------------------------------

def _input_state(spark: SparkSession, name: str, data_dir: str, *tables: str) -> str:
    """The job's state folder for these tables. A replaced single-file table starts afresh."""
    versions = "".join(runner.file_version(spark, table_path(data_dir, t)) for t in tables)
    return state_dir(spark, name, data_dir, versions)


def ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive files that are new since the last run and return the raw place table."""
    loader = ArchiveLoader(spark, _input_state(spark, "place_table", data_dir, "archive_files"))
    loader.load(T.archive_listing(spark, data_dir), NOW)
    return loader.places().select("place_id", "path", "position", "business_type", "cell_id",
                                  "written_at")


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    published = publish(T.landed_places(spark, data_dir), state_dir(spark, "prod", data_dir))
    return published.counts(spark)


def refresh_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(T.landed_places(spark, data_dir), state_dir(spark, "prod", data_dir)).leads


def daily_lead_run(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_daily(T.grid_cells(spark, data_dir), T.archive_listing(spark, data_dir),
                    _input_state(spark, "daily_run", data_dir, "grid_cells", "archive_files"), NOW, EXPORT_DATE)
    return run.calls


# -- crawling and load monitoring -----------------------------------------------------

CRAWL_RUN_DATE = "2027-01-01"
CRAWL_RUN_ID = "replay"


def fetch_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every pending search from the known places and write the replies
    as a new archive run; returns one row per written file."""
    pending = search.plan_crawl(T.grid_cells(spark, data_dir), T.archive_listing(spark, data_dir))
    replies = crawl.answer_from_places(pending, _known_places(spark, data_dir))
    folder = crawl.write_replies(replies, work_dir(spark, "archive"), CRAWL_RUN_DATE, CRAWL_RUN_ID)
    written = crawl.read_replies(spark, folder)
    return written.select("path", "cell_id", "business_type", "size_bytes",
                          F.size(F.from_json("body", "array<string>")).alias("places"))


def refine_saturated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return crawl.refine_saturated(search.search_requests(T.grid_cells(spark, data_dir)),
                                  _known_places(spark, data_dir))


def load_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.score_loads(anomaly.load_volumes(T.landed_places(spark, data_dir)))


def archive_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.archive_run_summary(T.archive_listing(spark, data_dir))


def tier_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tier_mix_by_type(_leads(spark, data_dir))


def tier_thresholds_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tier_thresholds_by_type(_leads(spark, data_dir))


def area_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List areas with few callable leads, and write their search centres as seeds for the next crawl."""
    leads = durable(_leads(spark, data_dir).select("area", "has_phone", "search_lat", "search_lng"))
    gaps = M.coverage_gaps(leads)
    SnapshotTable(spark, state_dir(spark, "gap_seeds", data_dir)).write(M.gap_seeds(leads, gaps))
    return gaps


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.review_growth(A.documents(T.archive_listing(spark, data_dir)))


# -- leads over time and searches to skip ------------------------------------------------

CALLS_PER_DAY = 6


def daily_call_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.daily_call_plan(T.landed_places(spark, data_dir), CALLS_PER_DAY)


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.coverage_history(T.landed_places(spark, data_dir))


def skippable_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cover.skippable_searches(T.archive_listing(spark, data_dir))


# -- crawling, loading and exporting in one go -------------------------------------------

LOADED_UNTIL = dt.datetime(2026, 7, 1)


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files written until :data:`LOADED_UNTIL`, then, in a run of its
    own, all that came later; return the places that the second run changed."""
    listing, root = T.archive_listing(spark, data_dir), work_dir(spark, "new_files")
    ArchiveLoader(spark, root).load(listing.where(F.col("written_at") <= wall_clock(LOADED_UNTIL)), LOADED_UNTIL)
    return ArchiveLoader(spark, root).load_and_report(listing, NOW)


def crawl_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every open search, archive the replies and load them; return the
    places they hold. A later run over the same tables finds nothing open."""
    root = _input_state(spark, "crawl", data_dir, "grid_cells", "archive_files", "landed_places")
    folder = f"{root}/raw/{CRAWL_RUN_DATE}/{CRAWL_RUN_ID}"
    cells, listing = T.grid_cells(spark, data_dir), T.archive_listing(spark, data_dir)

    def new_files() -> DataFrame:
        return crawl.read_replies(spark, folder) if path_exists(spark, folder) else listing.limit(0)

    pending = durable(search.plan_crawl(cells, search.searched_pairs(listing).unionByName(
        search.searched_pairs(new_files()))))
    if not pending.isEmpty():
        known = crawl.answer_from_places(pending, _known_places(spark, data_dir)).withColumnRenamed("body", "known")
        crawl.crawl_searches(durable(pending.join(known, ["cell_id", "business_type"])), crawl.known_places_service,
                             root, CRAWL_RUN_DATE, CRAWL_RUN_ID)
    ArchiveLoader(spark, f"{root}/places").load(new_files(), NOW)
    return crawl.found_places(new_files())


def quarantine_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set faulty leads aside, export the call list of the others, and say which is which."""
    return judged_leads(export_accepted(_leads(spark, data_dir), state_dir(spark, "quarantine", data_dir), EXPORT_DATE))


# -- corrections ----------------------------------------------------------------------------

UNDO_FROM, UNDO_UNTIL = dt.datetime(2026, 4, 1), dt.datetime(2026, 7, 1)
REPAIRED_AT = dt.datetime(2027, 2, 1)


def fill_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged places with all areas that can be filled in, check them, and report what was filled."""
    filled, report = areas.fill_missing_areas(latest_per_key(spark, data_dir))
    table = SnapshotTable(spark, state_dir(spark, "filled_places", data_dir))
    table.write(filled)
    for row in Q.validate_staging(table.read()).collect():
        log.info("filled places: %s %s %s", row["check"], row["value"], row["outcome"])
    return report


def undo_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the loads of a period out of the raw place table and rebuild leads and marts from it."""
    root = state_dir(spark, "corrected", data_dir)
    after, changes = H.undo_loads(T.landed_places(spark, data_dir), UNDO_FROM, UNDO_UNTIL)
    table = SnapshotTable(spark, f"{root}/raw_places")
    table.write(after)
    publish(table.read().select("raw_data", "ingested_at"), f"{root}/prod")
    return changes


def repair_place_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge places into the raw place table that the archive has newer, and return them."""
    table = SnapshotTable(spark, work_dir(spark, "repaired"))
    table.write(H.replay_loads(T.landed_places(spark, data_dir)))
    archived = ArchiveLoader(spark, _input_state(spark, "place_table", data_dir, "archive_files"))
    archived.load(T.archive_listing(spark, data_dir), NOW)
    late = H.outdated_places(table.read(), archived.places())
    report = durable(late.drop("raw_data"))  # the documents are read only for the merge
    if not report.isEmpty():
        repaired = late.select("place_id", "raw_data", wall_clock(REPAIRED_AT).alias("ingested_at"))
        table.write(H.merge_load(table.read(), repaired))
    return report


def extend_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cells that survey areas and seeds want to the crawl work list, and return them."""
    grid = T.grid_cells(spark, data_dir)
    added = durable(G.extend_grid(T.survey_areas(spark, data_dir), T.search_seeds(spark, data_dir), grid))
    SnapshotTable(spark, state_dir(spark, "work_list", data_dir)).write(grid.unionByName(added.select(grid.columns)))
    return added


# -- where further searches pay off ------------------------------------------------------

def rank_pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.rank_pending_searches(T.grid_cells(spark, data_dir), T.archive_listing(spark, data_dir))


def hidden_place_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.hidden_place_estimate(T.archive_listing(spark, data_dir))


def reply_format_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reply_fields(T.archive_listing(spark, data_dir))
