"""Tests that queries fully expressible in SQL match their DuckDB reference results."""

import re

import pytest

from regionlens.queries import (
    analysis,
    analysis_sql,
    charts,
    charts_sql,
    cleaning,
    cleaning_sql,
    clustering,
    clustering_sql,
    extraction,
    extraction_sql,
    jobs,
    jobs_sql,
    reports,
    reports_sql,
    streaming,
    streaming_sql,
    warehouse,
    warehouse_sql,
)
from tests.support.tables import assert_same_table, run_sql

UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)

REFERENCE_SQL = {
    jobs.run_extract_to_reports: jobs_sql.REGIONS_BY_RUN,
    jobs.run_analysis: jobs_sql.ANALYSIS_VIEW_REGIONS,
    extraction.extract_bundles: extraction_sql.BUNDLE_SUMMARIES,
    extraction.fetch_responses: extraction_sql.REQUEST_OUTCOMES,
    extraction.land_raw_snapshots: extraction_sql.SNAPSHOTS,
    extraction.scan_observation_snapshots: extraction_sql.SNAPSHOT_OBSERVATIONS,
    extraction.scan_state_snapshots: extraction_sql.SNAPSHOT_STATES,
    extraction.scan_region_snapshots: extraction_sql.SNAPSHOT_REGIONS,
    extraction.validate_payloads: extraction_sql.PAYLOAD_VALIDATION_RESULTS,
    extraction.validate_bundles: extraction_sql.BUNDLE_ERRORS,
    extraction.replay_snapshots: extraction_sql.REPLAYED_FACTS,
    extraction.payload_key_drift: extraction_sql.KEY_USAGE,
    cleaning.build_region_dim: cleaning_sql.REGION_DIMENSION,
    cleaning.build_state_dim: cleaning_sql.STATE_DIMENSION,
    cleaning.clean_observations: cleaning_sql.CLEAN_OBSERVATIONS,
    cleaning.build_fact: cleaning_sql.YEARLY_FACTS,
    cleaning.quarantine_observations: cleaning_sql.UNPARSEABLE_RECORDS,
    cleaning.misread_amounts: cleaning_sql.MISPLACED_DECIMAL_POINTS,
    cleaning.measure_coverage: cleaning_sql.JOIN_COVERAGE,
    cleaning.revision_history: cleaning_sql.REVISION_HISTORY,
    cleaning.reconcile_routes: cleaning_sql.ROUTE_DIFFERENCES,
    warehouse.load_warehouse: warehouse_sql.LOAD_SUMMARIES,
    warehouse.load_regions: warehouse_sql.LOADED_REGIONS,
    warehouse.load_states: warehouse_sql.LOADED_STATES,
    warehouse.rejected_states: warehouse_sql.REJECTED_STATES,
    warehouse.check_constraints: warehouse_sql.CONSTRAINT_VIOLATIONS,
    warehouse.evolve_fact_schema: warehouse_sql.FACTS_IN_CURRENT_SCHEMA,
    warehouse.warehouse_view: warehouse_sql.RANKED_VIEW,
    warehouse.publish_to_database: warehouse_sql.PUBLISHED_FACTS,
    warehouse.analyse_database: warehouse_sql.PUBLISHED_RANKING,
    warehouse.warehouse_sql: warehouse_sql.REGION_TOTALS,
    warehouse.preview_region_moves: warehouse_sql.REGION_CHANGES,
    warehouse.preview_reload: warehouse_sql.PENDING_REVISIONS,
    reports.export_ranking_report: reports_sql.DEVELOPMENT_RANKING,
    reports.export_regional_report: reports_sql.FILE_ROUTE_REGIONS,
    reports.top_states: reports_sql.RICHEST_STATES,
    reports.analysis_table: reports_sql.FACTS_WITH_DIMENSIONS,
    reports.table_row_counts: reports_sql.ROW_COUNTS,
    reports.null_profile: reports_sql.NULL_COUNTS,
    reports.refresh_regional_report: reports_sql.REFRESHED_REGIONS,
    reports.compare_regions: reports_sql.REGION_COMPARISON,
    reports.top_states_per_region: reports_sql.RICHEST_STATES_PER_REGION,
    reports.latest_indicators: reports_sql.LATEST_INDICATORS,
    charts.export_chart_tables: charts_sql.CHART_SUMMARIES,
    charts.report_population_by_state: charts_sql.POPULATION_BY_STATE,
    charts.report_population_by_region: charts_sql.POPULATION_BY_REGION,
    charts.report_population_share: charts_sql.POPULATION_SHARE,
    charts.report_gdp_by_state: charts_sql.GDP_BY_STATE,
    charts.report_mean_gdp_by_region: charts_sql.MEAN_GDP_BY_REGION,
    charts.report_per_capita_ranking: charts_sql.PER_CAPITA_RANKING,
    charts.report_population_vs_gdp: charts_sql.POPULATION_VS_GDP,
    charts.report_state_means: charts_sql.STATE_MEANS,
    charts.population_gdp_grid: charts_sql.GRID_COUNTS,
    analysis.rank_movement: analysis_sql.RANK_CHANGES,
    analysis.per_capita_convergence: analysis_sql.CONVERGENCE,
    analysis.regional_growth_sources: analysis_sql.GROWTH_DECOMPOSITION,
    analysis.population_gdp_correlation: analysis_sql.SIZE_CORRELATIONS,
    analysis.development_by_size: analysis_sql.PER_CAPITA_BY_DECILE,
    analysis.regional_inequality: analysis_sql.INEQUALITY_INDICES,
    analysis.regional_concentration: analysis_sql.LEADING_STATES,
    analysis.gdp_population_model: analysis_sql.GDP_POPULATION_REGRESSION,
    clustering.standardize_features: clustering_sql.Z_SCORES,
    streaming.stream_ingest_snapshots: streaming_sql.INGESTED_OBSERVATIONS,
    streaming.stream_complete_runs: streaming_sql.RUN_STATUS,
    streaming.stream_latest_observations: streaming_sql.LATEST_POPULATION,
    streaming.stream_upsert_states: streaming_sql.CURRENT_STATES,
    streaming.stream_regional_population: streaming_sql.REGIONAL_POPULATION,
    streaming.stream_top_states: streaming_sql.CURRENT_LEADERS,
    streaming.stream_feed_quality: streaming_sql.DAILY_QUALITY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query, capsys):
    result = query(spark, data_dir)
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_table(result.toArrow(), expected)

    result.explain()
    assert not re.search(UNSCALABLE_OPERATORS_PATTERN, capsys.readouterr().out)
