"""Greedy set cover: select a small set of ZIP codes that together cover every species."""

import heapq
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.ingest.names import normalize_name
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage, staging_scope
from tallywing.sources.tables import read_observations, create_small_df

_SCHEMA = "pick_rank int, zipcode string, new_species bigint, covered_species bigint"
_MAX_CANDIDATES = 2000
_MAX_CANDIDATE_ENTRIES = 500_000


def select_covering_zips(
    observations: DataFrame, max_candidates: int = _MAX_CANDIDATES
) -> DataFrame:
    """Repeatedly select the ZIP code with the most uncovered species, breaking ties by lowest code.

    Species names are normalized for case, whitespace and Unicode form. Each iteration computes the
    marginal gain of every ZIP code, then selects from a bounded set of top candidates while one of
    them still outranks the best non-candidate. Gains never increase, so the result is identical to
    selecting one ZIP code per iteration.
    """
    zip_species = (
        observations.where("category = 'species'")
        .select("zipcode", "common_name")
        .dropna()
    )
    picks, covered_count = [], 0
    with staging_scope():
        normalized = stage(zip_species.distinct()).frame.select(
            "zipcode", normalize_name(F.col("common_name"))
        )
        uncovered = stage(
            normalized.toDF("zipcode", "species").distinct().where("species != ''")
        )
        while uncovered.row_count:
            batch_start = len(picks)
            for zipcode, gain in _select_greedy_batch(uncovered.frame, max_candidates):
                covered_count += gain
                metrics = {"new_species": gain, "covered_species": covered_count}
                picks.append(
                    {"pick_rank": len(picks) + 1, "zipcode": zipcode} | metrics
                )
            in_batch = F.col("zipcode").isin(
                [pick["zipcode"] for pick in picks[batch_start:]]
            )
            newly_covered = stage(
                uncovered.frame.where(in_batch).select("species").distinct()
            )
            uncovered = stage(
                lookup_join(uncovered.frame, newly_covered, ["species"], "left_anti")
            )
    return create_small_df(observations.sparkSession, picks, _SCHEMA)


def _select_greedy_batch(
    uncovered: DataFrame, max_candidates: int
) -> Iterator[tuple[str, int]]:
    """Yield one or more greedy selections as ``(zipcode, number of newly covered species)``."""
    zip_scores = uncovered.groupBy("zipcode").agg((-F.count("*")).alias("loss"))
    top_zips = (
        zip_scores.select("loss", "zipcode")
        .orderBy("loss", "zipcode")
        .take(max_candidates + 1)
    )
    num_candidates = min(max_candidates, _MAX_CANDIDATE_ENTRIES // -top_zips[0].loss)
    if num_candidates < 2:
        yield top_zips[0].zipcode, -top_zips[0].loss
        return
    candidate_rows = [{"zipcode": zipcode} for _, zipcode in top_zips[:num_candidates]]
    candidates = stage(
        create_small_df(uncovered.sparkSession, candidate_rows, "zipcode string")
    )
    species_sets = (
        lookup_join(uncovered, candidates, ["zipcode"])
        .groupBy("zipcode")
        .agg(F.collect_set("species"))
    )
    species_by_zip = {
        zipcode: set(species) for zipcode, species in species_sets.collect()
    }
    heap = list(map(tuple, top_zips[: num_candidates + 1]))
    covered = set()
    while heap and heap[0][1] in species_by_zip:
        neg_gain, zipcode = heapq.heappop(heap)
        new_species = species_by_zip[zipcode] = species_by_zip[zipcode] - covered
        if len(new_species) == -neg_gain:
            covered |= new_species
            yield zipcode, len(new_species)
        elif new_species:
            heapq.heappush(heap, (-len(new_species), zipcode))


def priority_zip_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, ranked set of ZIP codes that together cover every species."""
    return select_covering_zips(read_observations(spark, data_dir))
