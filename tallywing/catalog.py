"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write files or persist state also accept an ``output`` directory. If it is omitted,
they create a directory under ``spark.checkpoint.dir`` and log its path.
"""

from tallywing.ecology import composition, outings, priorities, ranges, seasons, visits
from tallywing.geography import assignment, crosswalk, neighbourhood, proximity
from tallywing.ingest import boundaries, exports, names, quality
from tallywing.jobs import classify, range_report, share_layer, species_counts
from tallywing.learning import audit, communities, evaluation, features, presence
from tallywing.maps import choropleth, grids, layers, tiles
from tallywing.reports import estimates, saved_requests, shares, summaries
from tallywing.store import layout, merge, recode, refresh
from tallywing.streaming import arrivals, tallies

QUERIES = {
    query.__name__: query
    for query in (
        # Core analyses
        share_layer.zip_species_ratio_layer,
        species_counts.species_counts_in_range,
        range_report.range_report,
        classify.predict_category,
        # Ingestion and data quality
        boundaries.shapefile_layer_scan,
        boundaries.prepare_zip_lookup,
        exports.csv_ingest,
        exports.csv_schema_inference,
        names.name_variants,
        quality.normalize_counts,
        quality.validate_observations,
        quality.latest_observation_versions,
        # Store maintenance
        layout.rewrite_store_by_year,
        merge.merge_observation_changes,
        recode.reassign_zip_codes,
        refresh.refresh_zip_species_ratio,
        # Reports
        shares.zip_species_ratio,
        shares.zip_totals,
        shares.all_species_zip_ratios,
        shares.zip_ratio_by_month,
        shares.zip_ratio_change,
        summaries.extent_stats,
        summaries.zip_time_rollup,
        summaries.zip_coverage,
        saved_requests.refused_requests,
        saved_requests.batch_range_reports,
        saved_requests.batch_species_counts,
        saved_requests.batch_zip_ratios,
        saved_requests.empty_report_diagnosis,
        estimates.approx_species_richness,
        estimates.approx_count_quantiles,
        estimates.unusual_flock_sizes,
        estimates.approx_busiest_sites,
        estimates.sampled_zip_ratio,
        # Geography
        assignment.spatial_join_zip,
        assignment.nearest_zip_for_unmatched,
        crosswalk.zip_edition_crosswalk,
        neighbourhood.zip_ratio_hotspots,
        neighbourhood.zip_ratio_gap_fill,
        proximity.nearest_known_sighting,
        proximity.nearest_observations,
        # Ecology
        composition.zip_diversity,
        composition.similar_zips,
        ranges.species_range_change,
        ranges.species_range_hulls,
        ranges.species_range_patches,
        ranges.sighting_clusters,
        seasons.species_monthly_centres,
        seasons.species_rolling_counts,
        seasons.species_season_dates,
        visits.species_cooccurrence,
        visits.species_yearly_trend,
        outings.outing_detections,
        priorities.priority_zip_cover,
        # Maps
        choropleth.choropleth_classes,
        choropleth.choropleth_raster,
        tiles.choropleth_image_tiles,
        layers.zip_ratio_geojson_export,
        layers.zip_prefix_ratio_layer,
        layers.simplify_zip_layer,
        grids.observation_tile_counts,
        grids.species_density_surface,
        grids.adaptive_density_grid,
        grids.map_point_sample,
        # Machine learning
        features.name_tokens,
        features.hashed_name_features,
        features.category_label_index,
        features.train_test_split,
        evaluation.category_model_search,
        evaluation.category_model_metrics,
        evaluation.category_unseen_name_validation,
        audit.audit_stored_categories,
        communities.zip_community_clusters,
        presence.species_presence_model,
        # Streaming
        arrivals.stream_prepare_observations,
        arrivals.stream_category_scoring,
        arrivals.stream_apply_changes,
        tallies.stream_zip_species_ratio,
        tallies.stream_species_weekly_counts,
        tallies.stream_range_watch,
        tallies.stream_first_sightings,
    )
}
