"""Businesses (entities) per release and how they move between consecutive releases.

An entity row is a register row with exactly one non-empty INN. When an INN has several rows
in a release, the one with the greatest (inclusion date, source file, category) counts; that
is the release's entity state. Releases are numbered 1..n in date order (only releases with a
non-empty snapshot count), and consecutive releases are compared by joining state i with
state i-1 on (index, INN), one shuffle on INN for every release at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.dates import parse_dmy


def entity_rows(snapshot: DataFrame) -> DataFrame:
    has_ip = F.coalesce(F.col("inn_ip"), F.lit("")) != ""
    has_ul = F.coalesce(F.col("inn_ul"), F.lit("")) != ""
    return (snapshot.filter(has_ip != has_ul)
            .select("release_date",
                    F.when(has_ip, F.col("inn_ip")).otherwise(F.col("inn_ul")).alias("inn"),
                    F.when(has_ip, F.lit("ip")).otherwise(F.lit("org")).alias("kind"),
                    "category", "included_raw", "source_file"))


def entity_states(snapshot: DataFrame) -> DataFrame:
    """One row per (release_date, inn): kind, category, included_raw, source_file, included_on."""
    rows = entity_rows(snapshot).withColumn("included_on", parse_dmy("included_raw"))
    best = F.max(F.struct(F.col("included_on"), F.col("source_file"), F.col("category"), F.col("kind"),
                          F.col("included_raw")))
    return (rows.groupBy("release_date", "inn").agg(best.alias("_b"))
            .select("release_date", "inn", F.col("_b.kind").alias("kind"), F.col("_b.category").alias("category"),
                    F.col("_b.included_raw").alias("included_raw"), F.col("_b.source_file").alias("source_file"),
                    F.col("_b.included_on").alias("included_on"))
            .withColumn("region", F.substring("inn", 1, 2)))


def release_index(snapshot_or_states: DataFrame) -> DataFrame:
    """(release_date, idx) for releases with rows, idx = 1..n in date order. One row per
    release, so the single-task window and later broadcasts stay bounded by the release count."""
    rel = snapshot_or_states.select("release_date").distinct()
    return rel.withColumn("idx", F.row_number().over(Window.orderBy("release_date")))


def indexed_states(states: DataFrame, releases: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """States with the number of their release, and these numbers. `releases` has those of all releases,
    also of one whose rows are no entity rows; without it only releases with states count."""
    idx = release_index(states) if releases is None else releases
    return states.join(F.broadcast(idx), "release_date"), idx


def consecutive_pairs(states: DataFrame, releases: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Full outer join of every release's states with the previous release's, on INN.

    Returns (pairs, index): pairs has release_date (of R), inn, cur_* and prev_* columns;
    rows exist only for releases with a predecessor.
    """
    s, idx = indexed_states(states, releases)
    cols = ["kind", "category", "included_raw", "included_on", "region"]
    cur = s.select("idx", "inn", *[F.col(c).alias(f"cur_{c}") for c in cols], F.lit(True).alias("in_cur"))
    prev = s.select((F.col("idx") + 1).alias("idx"), "inn", *[F.col(c).alias(f"prev_{c}") for c in cols],
                    F.lit(True).alias("in_prev"))
    # The inner join with the index drops idx n+1 (states of the last release shifted forward).
    pairs = (cur.join(prev, ["idx", "inn"], "full_outer")
             .filter(F.col("idx") >= 2)
             .join(F.broadcast(idx), "idx")
             .withColumn("in_cur", F.coalesce("in_cur", F.lit(False)))
             .withColumn("in_prev", F.coalesce("in_prev", F.lit(False)))
             .withColumn("region", F.coalesce("cur_region", "prev_region")))
    return pairs, idx


def release_diff(states: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    pairs, _ = consecutive_pairs(states, releases)
    change = (F.when(F.col("in_cur") & ~F.col("in_prev"), "entered")
              .when(F.col("in_prev") & ~F.col("in_cur"), "left")
              .when(~F.col("cur_category").eqNullSafe(F.col("prev_category")), "recategorised"))
    return (pairs.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("release_date", "inn", "change", F.col("prev_category").alias("old_category"),
                    F.col("cur_category").alias("new_category")))


def transition_matrix(states: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    pairs, _ = consecutive_pairs(states, releases)
    both = pairs.filter(F.col("in_cur") & F.col("in_prev"))
    return (both.groupBy("release_date", F.col("prev_category").alias("from_category"),
                         F.col("cur_category").alias("to_category"))
            .agg(F.count(F.lit(1)).alias("n_entities")))


def new_entrants(states: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    pairs, _ = consecutive_pairs(states, releases)
    entrants = pairs.filter(F.col("in_cur") & ~F.col("in_prev"))
    entry = (F.when(F.col("cur_included_on") == F.col("release_date"), "included_on_release")
             .when(F.col("cur_included_on") < F.col("release_date"), "older_date")
             .otherwise("other"))
    return (entrants.groupBy("release_date", F.col("cur_kind").alias("kind"), F.col("cur_category").alias("category"),
                             entry.alias("entry_type"))
            .agg(F.count(F.lit(1)).alias("n_entities")))


def region_entry_ranking(states: DataFrame, releases: DataFrame | None = None, top: int = 5) -> DataFrame:
    pairs, _ = consecutive_pairs(states, releases)
    per_region = (pairs.filter(F.col("in_cur") & ~F.col("in_prev"))
                  .groupBy("release_date", "region").agg(F.count(F.lit(1)).alias("n_entrants")))
    # Regions per release are few (two-digit codes), so ranking them in one task is bounded.
    w = Window.partitionBy("release_date").orderBy(F.col("n_entrants").desc(), F.col("region").asc())
    return (per_region.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
            .select("release_date", "rank", "region", "n_entrants"))


def rolling_change_rate(states: DataFrame, releases: DataFrame | None = None, steps: int = 3) -> DataFrame:
    """Per region and release, base and changed counts of the step ending at R, and the rate
    over the window of the last `steps` steps. Each step's counts are fanned out to the steps
    whose window covers it, so the result needs no grid of regions x releases."""
    pairs, idx = consecutive_pairs(states, releases)
    both = pairs.filter(F.col("in_cur") & F.col("in_prev"))
    per_step = (both.groupBy("idx", "region")
                .agg(F.count(F.lit(1)).alias("base"),
                     F.count_if(~F.col("cur_category").eqNullSafe(F.col("prev_category"))).alias("changed")))
    fanned = (per_step.withColumn("target", F.explode(F.sequence(F.col("idx"), F.col("idx") + steps - 1)))
              .groupBy(F.col("target").alias("idx"), "region")
              .agg(F.sum(F.when(F.col("target") == F.col("idx"), F.col("base")).otherwise(0)).alias("base"),
                   F.sum(F.when(F.col("target") == F.col("idx"), F.col("changed")).otherwise(0)).alias("changed"),
                   F.sum("base").alias("_base_w"), F.sum("changed").alias("_changed_w")))
    # Joining the index drops targets past the last release.
    return (fanned.filter(F.col("_base_w") > 0).join(F.broadcast(idx), "idx")
            .select("release_date", "region", F.col("base").cast("bigint"), F.col("changed").cast("bigint"),
                    (F.col("_changed_w") / F.col("_base_w")).cast("double").alias("rate3")))


def presence_spells(states: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Maximal runs of consecutive releases per INN (gaps and islands: idx - row_number is
    constant inside a run). An INN has at most one row per release, so each INN's window is
    bounded by the release count."""
    s, _ = indexed_states(states, releases)
    w = Window.partitionBy("inn").orderBy("idx")
    runs = (s.withColumn("_run", F.col("idx") - F.row_number().over(w))
            .withColumn("_prev_cat", F.lag("category").over(w))
            .withColumn("_prev_idx", F.lag("idx").over(w)))
    changed = (F.col("_prev_idx") == F.col("idx") - 1) & ~F.col("_prev_cat").eqNullSafe(F.col("category"))
    spells = (runs.groupBy("inn", "_run")
              .agg(F.min("release_date").alias("first_release"), F.max("release_date").alias("last_release"),
                   F.count(F.lit(1)).cast("int").alias("n_releases"),
                   F.count_if(changed).cast("int").alias("category_changes"),
                   F.min_by("category", "idx").alias("first_category"),
                   F.max_by("category", "idx").alias("last_category")))
    w2 = Window.partitionBy("inn").orderBy("_run")
    return spells.withColumn("spell_no", F.row_number().over(w2).cast("int")).select(
        "inn", "spell_no", "first_release", "last_release", "n_releases", "category_changes", "first_category",
        "last_category")


def cohort_retention(states: DataFrame, releases: DataFrame, release_dates: list) -> DataFrame:
    """Cohort = month of the inclusion date at an INN's first release (NULL when unreadable).
    `release_dates` is the short list of releases, used to give every cohort a row per release."""
    s, _ = indexed_states(states, releases)
    first = (s.groupBy("inn").agg(F.min_by("included_on", "idx").alias("_inc"))
             .select("inn", F.trunc("_inc", "month").alias("cohort_month")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    present = (s.select("inn", "release_date").join(first, "inn")
               .groupBy("cohort_month", "release_date").agg(F.count(F.lit(1)).alias("n_present")))
    grid = sizes.withColumn("release_date", F.explode(F.array(*[F.lit(d) for d in release_dates])))
    p = present.select(F.col("cohort_month").alias("_c"), F.col("release_date").alias("_r"), "n_present")
    cond = F.col("cohort_month").eqNullSafe(F.col("_c")) & (F.col("release_date") == F.col("_r"))
    out = grid.join(p, cond, "left").withColumn("n_present", F.coalesce("n_present", F.lit(0)).cast("bigint"))
    return out.select("cohort_month", "release_date", "cohort_size", "n_present",
                      (F.col("n_present") / F.col("cohort_size")).cast("double").alias("share"))


def region_category_census(states: DataFrame) -> DataFrame:
    return (states.groupBy("release_date", "region", "kind", "category")
            .agg(F.count(F.lit(1)).alias("n_entities")))


def approx_distinct_inns(states: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per release and region; partial sketches merge map-side."""
    return states.groupBy("release_date", "region").agg(F.approx_count_distinct("inn", rsd).alias("approx_inns"))


def duplicate_inns(snapshot: DataFrame) -> DataFrame:
    occ = snapshot.select("release_date", "source_file", "category",
                          F.explode(F.array("inn_ip", "inn_ul")).alias("inn")).filter(
        F.coalesce(F.col("inn"), F.lit("")) != "")
    return (occ.groupBy("release_date", "inn")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"),
                 F.count_distinct("category").alias("n_categories"))
            .filter(F.col("n_rows") > 1))
