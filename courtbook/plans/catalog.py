"""Registry of jobs runnable by name. Each takes a SparkSession first and returns a DataFrame."""

from courtbook.analyses import (
    class_comparisons,
    coach_careers,
    coach_impact,
    draft_classes,
    draft_picks,
    hall_model,
    hall_of_fame,
    league,
    player_careers,
    playoff_balance,
    team_strength,
    titles,
)
from courtbook.identity import audits, lineage, name_matching, people, team_codes
from courtbook.incremental import changed_models, playoff_years
from courtbook.incremental import coach_careers as stored_careers
from courtbook.marts import jobs as marts
from courtbook.plans import build, maintenance, publishing, query, reports
from courtbook.quality import fan_out, findings, season_audits, source_audits
from courtbook.sources import csv_files
from courtbook.staging import jobs as staging
from courtbook.staging import money
from courtbook.streaming import allstar_intake, running_totals

JOBS_BY_TOPIC = {
    "Loading": (csv_files.load_source_files, csv_files.load_correction_files),
    "Whole warehouse": (
        build.build_warehouse,
        build.data_test_report,
        query.query_warehouse,
        reports.serve_reports_from_marts,
        reports.refresh_reports,
        publishing.publish_catalog,
        publishing.describe_catalog,
        publishing.reload_warehouse,
        maintenance.compare_warehouses,
        maintenance.compact_table,
        maintenance.list_unused_folders,
    ),
    "Staging": (
        staging.stage_bios,
        staging.stage_coach_info,
        staging.stage_coach_awards,
        staging.stage_drafts,
        staging.stage_hall_of_fame,
        staging.stage_player_awards,
        staging.stage_allstars,
        staging.stage_playoffs,
        staging.stage_regular_season,
        money.cents_to_dollars,
    ),
    "Marts": (
        marts.mart_coach_performance,
        marts.mart_player_accolades,
        marts.mart_draft_performance,
        marts.mart_playoff_trends,
    ),
    "Data quality": (
        findings.check_not_null,
        findings.check_unique_keys,
        findings.check_accepted_values,
        findings.check_relationships,
        fan_out.audit_mart_fan_out,
        source_audits.audit_dropped_rows,
        source_audits.audit_coverage_by_year,
        source_audits.audit_box_scores,
        source_audits.audit_repeated_draft_entries,
        source_audits.audit_hall_double_inductions,
        season_audits.audit_playoff_season_gaps,
        season_audits.audit_coach_records,
        season_audits.audit_playoff_records,
        season_audits.audit_games_played,
    ),
    "Identity": (
        audits.audit_allstar_id_collisions,
        audits.audit_correction_impact,
        audits.audit_namesakes,
        name_matching.suggest_id_corrections,
        name_matching.recover_hall_ids_by_name,
        team_codes.suggest_team_code_corrections,
        lineage.resolve_correction_chains,
        lineage.franchise_lineage,
        people.resolve_person_identities,
        people.propose_composite_corrections,
    ),
    "Draft value": (
        draft_picks.pick_value_curve,
        draft_picks.pick_expected_value,
        draft_picks.pick_value_fit,
        draft_picks.draft_value_and_bust_boards,
        draft_picks.approx_score_percentiles,
        draft_picks.team_draft_record,
        draft_classes.draft_class_strength,
        class_comparisons.draft_class_shrunk_strength,
        class_comparisons.draft_class_early_career,
        class_comparisons.draft_class_projection,
        draft_classes.draft_score_reweighted,
        draft_classes.draft_score_sensitivity,
        draft_classes.draft_value_by_origin,
    ),
    "Players and the Hall of Fame": (
        hall_of_fame.hall_of_fame_profile,
        hall_of_fame.hall_rate_by_allstar_count,
        hall_of_fame.hall_of_fame_snubs,
        hall_of_fame.hall_induction_wait,
        hall_model.hall_of_fame_model,
        player_careers.allstar_career_box_scores,
        player_careers.player_accolade_timeline,
    ),
    "Coaches": (
        coach_careers.coach_leaderboard,
        coach_careers.coach_full_season_totals,
        coach_careers.coach_tenure_spells,
        coach_careers.coach_survival_curve,
        coach_careers.coach_results_by_playing_career,
        coach_impact.coach_change_effect,
        coach_impact.coach_midseason_change_effect,
        coach_impact.coach_effect_model,
    ),
    "Playoffs and the league": (
        titles.greatest_playoff_runs,
        titles.playoff_dynasties,
        titles.title_concentration,
        titles.franchise_history,
        playoff_balance.conference_balance,
        playoff_balance.playoff_upsets,
        playoff_balance.playoff_depth_profile,
        league.league_parity,
        league.standings_mobility,
        league.approx_league_size,
        team_strength.team_expected_wins,
        team_strength.champion_playing_style,
    ),
    "Incremental updates": (
        changed_models.rebuild_changed_models,
        stored_careers.build_coach_careers,
        stored_careers.merge_coach_delivery,
        playoff_years.replace_playoff_year,
    ),
    "Streams": (
        running_totals.stream_award_counts,
        running_totals.stream_draft_upsert,
        running_totals.stream_playoff_runs,
        allstar_intake.stream_allstar_intake,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
