"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

from tallywing.reports.estimates import (
    approx_busiest_sites,
    approx_count_quantiles,
    approx_species_richness,
    estimate_richness,
    sampled_zip_ratio,
    build_yearly_sketches,
)
from tallywing.sources.tables import IDENTIFIER, read_observations
from tests.brute_force import bird_count, group_rows, is_valid


def test_estimates_richness_per_year_and_across_years(
    spark, data_dir, sightings, tmp_path
):
    dated_rows = [
        r | {"year": r["observation_date"].year}
        for r in sightings
        if r["observation_date"]
    ]
    groups = group_rows(dated_rows, "zipcode", "year")
    groups |= {
        (zipcode, None): rows
        for zipcode, rows in group_rows(dated_rows, "zipcode").items()
    }
    estimates = approx_species_richness(spark, data_dir, str(tmp_path)).collect()
    assert {row[:2]: row.row_count for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for estimate_col, source_col in (
        ("name_estimate", "common_name"),
        ("sighting_estimate", IDENTIFIER),
    ):
        pairs = [
            (row[estimate_col], len(group_rows(groups[row[:2]], source_col)))
            for row in estimates
        ]
        assert all(
            abs(approx - exact) <= max(0.15 * exact, 4 * (exact > 0))
            for approx, exact in pairs
        )
        assert (
            fmean(
                abs(approx - exact) <= max(0.05 * exact, 2) for approx, exact in pairs
            )
            >= 0.99
        )

    sketches_df = spark.read.parquet(str(tmp_path)).where(
        "observation_year IN (2014, 2015)"
    )
    groups_in_range = (
        rows for (_, year), rows in groups.items() if year in (2014, 2015)
    )
    exact = len({row[IDENTIFIER] for rows in groups_in_range for row in rows})
    assert (
        abs(estimate_richness(sketches_df).first().sighting_estimate - exact)
        <= 0.05 * exact
    )


def test_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    observations_df = read_observations(spark, sample_dir)
    estimates = [
        sorted(
            estimate_richness(build_yearly_sketches(df), "zipcode")
            .drop("row_count")
            .collect()
        )
        for df in (
            observations_df,
            observations_df.union(observations_df).repartition(7),
        )
    ]
    assert estimates[0] == estimates[1]


def test_flock_size_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, sightings
):
    counted_rows = (row for row in sightings if row["observation_count"] != "X")
    rows_with_size = (
        row | {"size": bird_count(row["observation_count"]) or 0}
        for row in counted_rows
    )
    groups = group_rows(
        (row for row in rows_with_size if row["size"] > 0), "common_name"
    )
    rows = approx_count_quantiles(spark, data_dir).collect()
    assert sorted(row.common_name for row in rows) == sorted(groups)
    for row in rows:
        sizes = sorted(sighting["size"] for sighting in groups[row.common_name])
        assert (row.counted_rows, row.max_size) == (len(sizes), sizes[-1])
        assert row.p50 <= row.p90 <= row.p99
        for size, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert size in sizes
            assert bisect_left(sizes, size) <= (quantile + 0.002) * len(sizes) + 1
            assert bisect_right(sizes, size) >= (quantile - 0.002) * len(sizes) - 1


def test_busiest_sites_include_all_heavy_hitters_and_no_rare_sites(
    spark, data_dir, sightings
):
    site_counts = Counter((row["x"], row["y"]) for row in sightings if is_valid(row))
    total = sum(site_counts.values())
    rows = approx_busiest_sites(spark, data_dir).collect()
    rows_by_site = {row[:2]: row for row in rows}
    assert len(rows_by_site) == len(rows)
    assert {
        site for site, count in site_counts.items() if count >= 0.001 * total
    } <= rows_by_site.keys()
    for site, row in rows_by_site.items():
        assert row.total_rows == total
        assert (
            abs(row.row_estimate - site_counts[site])
            <= 0.0005 * total
            <= site_counts[site]
        )


def test_sampled_zip_ratio_is_within_sampling_error(spark, data_dir, sightings):
    def is_close(estimate, rows):
        counts = [bird_count(row["observation_count"]) or 0 for row in rows]
        return abs(estimate - sum(counts)) <= 4 * 3 * math.hypot(*counts)

    groups = group_rows(sightings, "zipcode")
    rows = sampled_zip_ratio(spark, data_dir).collect()
    total = sum(map(len, groups.values()))
    assert abs(sum(row.sampled_rows for row in rows) - total / 10) <= 4 * math.sqrt(
        0.09 * total
    )
    within_bounds = (
        is_close(row.total_estimate, groups[row.zipcode])
        and is_close(
            row.species_estimate,
            group_rows(groups[row.zipcode], "common_name")["Mallard"],
        )
        for row in rows
    )
    assert fmean(within_bounds) >= 0.9
    for _, _, total_estimate, species_estimate, ratio in rows:
        assert math.isclose(
            ratio, species_estimate / total_estimate if total_estimate > 0 else 0
        )
