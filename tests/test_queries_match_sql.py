"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from scanmill.queries import (
    cleaning,
    estimates,
    features,
    fleet,
    frames,
    lake,
    learning,
    publishing,
    spatial,
    thinning,
    voxels,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    cleaning.validate_point_table: cleaning.POINT_VALIDATION_SQL,
    cleaning.first_rejected_points: cleaning.FIRST_REJECTED_SQL,
    cleaning.check_point_timestamps: cleaning.TIMESTAMP_ERRORS_SQL,
    cleaning.radius_outlier_filter: cleaning.RADIUS_OUTLIERS_SQL,
    cleaning.statistical_outlier_filter: cleaning.STATISTICAL_OUTLIERS_SQL,
    cleaning.sensor_range_filter: cleaning.SENSOR_RANGES_SQL,
    estimates.approx_densest_voxels: estimates.DENSEST_VOXELS_SQL,
    features.enrich_points: features.ENRICHED_POINTS_SQL,
    features.colorize_by_intensity: features.INTENSITY_COLORS_SQL,
    features.class_summary: features.CLASS_SUMMARY_SQL,
    features.feature_quality_report: features.FEATURE_QUALITY_SQL,
    fleet.fleet_quality_rollup: fleet.QUALITY_ROLLUP_SQL,
    fleet.sensor_degradation_alerts: fleet.DEGRADATION_ALERTS_SQL,
    fleet.fleet_coverage_map: fleet.TILE_COVERAGE_SQL,
    fleet.vehicle_daily_distance: fleet.DAILY_DISTANCE_SQL,
    fleet.intensity_drift: fleet.INTENSITY_DRIFT_SQL,
    frames.drop_corrupt_frames: frames.USABLE_POINTS_SQL,
    frames.repair_frame_timestamps: frames.REPAIRED_TIMES_SQL,
    frames.frame_completeness: frames.FRAME_COMPLETENESS_SQL,
    frames.missing_frame_ranges: frames.MISSING_RANGES_SQL,
    frames.store_frames_as_pcd: frames.FRAME_POINTS_SQL,
    lake.tiled_feature_table: lake.TILED_FEATURES_SQL,
    lake.voxel_version_diff: lake.VOXEL_CHANGES_SQL,
    lake.upsert_frame_catalog: lake.FRAME_CATALOG_SQL,
    lake.retract_corrupt_frames: lake.CORRECTED_VOXELS_SQL,
    learning.voxel_feature_vectors: learning.FEATURE_VECTORS_SQL,
    learning.fit_intensity_falloff: learning.INTENSITY_FALLOFF_SQL,
    publishing.publish_delivery_report: publishing.DELIVERY_REPORT_SQL,
    publishing.publish_progress_marks: publishing.PROGRESS_MARKERS_SQL,
    publishing.cap_points_per_file: publishing.CAPPED_POINTS_SQL,
    spatial.crop_boxes_and_spheres: spatial.POINTS_IN_SOLIDS_SQL,
    spatial.crop_polygons: spatial.POINTS_IN_POLYGONS_SQL,
    spatial.height_above_ground: spatial.POINT_HEIGHTS_SQL,
    spatial.top_view_raster: spatial.TOP_VIEW_SQL,
    thinning.nearest_point_downsample: thinning.NEAREST_POINTS_SQL,
    voxels.downsample_valid_points: voxels.VOXEL_MEANS_SQL,
    voxels.voxel_pyramid: voxels.VOXEL_PYRAMID_SQL,
    voxels.voxel_majority_class: voxels.MAJORITY_CLASS_SQL,
    voxels.voxel_geometry: voxels.VOXEL_GEOMETRY_SQL,
    voxels.scene_change_detection: voxels.SCENE_CHANGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
