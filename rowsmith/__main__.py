"""Run one job from the command line.

    python -m rowsmith list
    python -m rowsmith time_in_status /data/tables --show 20
    python -m rowsmith booking_mart /data/tables --out /data/marts/bookings

The job reads its input tables (``<name>.parquet``) from the folder, and the
result is shown, or written as parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from rowsmith.plans import (
    annuities, articles, bookings, journals, loans, models, movies, payments, players, profiles, staff, staff_master,
    stays, ticket_reports, tickets, weather,
)

JOBS = {
    "ticket_status_timeline": tickets.status_timeline_job,
    "time_in_status": tickets.time_in_status_job,
    "timeline_with_status_totals": tickets.timeline_with_status_totals_job,
    "time_in_group": tickets.time_in_group_job,
    "current_ticket_state": tickets.current_ticket_state_job,
    "ticket_state_as_of": tickets.ticket_state_as_of_job,
    "status_transition_counts": tickets.status_transition_counts_job,
    "group_transition_counts": tickets.group_transition_counts_job,
    "ticket_reopen_rates": tickets.reopen_rates_job,
    "group_daily_load": tickets.group_daily_load_job,
    "ticket_resolution_times": tickets.resolution_times_job,
    "open_tickets_daily": tickets.open_tickets_daily_job,
    "ticket_activity_sessions": tickets.activity_sessions_job,
    "approx_distinct_tickets_per_status_day": tickets.approx_distinct_tickets_job,
    "approx_status_duration_quantiles": tickets.approx_duration_quantiles_job,
    "ticket_log_quarantine": tickets.quarantine_job,
    "ticket_log_partitioned_store": tickets.partitioned_store_job,
    "ticket_path_variants": ticket_reports.path_variants_job,
    "group_comment_keywords": ticket_reports.group_keywords_job,
    "clean_loan_applications": loans.clean_applications_job,
    "loan_null_profile": loans.null_profile_job,
    "purpose_category_counts": loans.purpose_counts_job,
    "loan_applications_quarantine": loans.quarantine_job,
    "sample_applications_by_income_type": loans.sample_job,
    "loan_debt_rate_by_income_band": loans.debt_rate_job,
    "player_age_band_report": players.age_band_report_job,
    "clean_players": players.clean_players_job,
    "club_player_counts": players.club_counts_job,
    "column_null_profile_all": profiles.null_profile_all,
    "normalize_staff_tables": staff.normalize_job,
    "staff_job_catalog": staff.job_catalog_job,
    "employee_job_links": staff.links_job,
    "staff_job_components": staff.components_job,
    "staff_multi_job_employees": staff.multi_job_job,
    "employee_city_conflicts": staff.city_conflicts_job,
    "staff_master_records": staff_master.master_records_job,
    "split_master_detail": journals.split_job,
    "subject_master": journals.master_job,
    "subject_block_stats": journals.block_stats_job,
    "student_attendance": journals.attendance_job,
    "cumulative_loan_payments": payments.cumulative_job,
    "cumulative_payments_keep_gaps": payments.keep_gaps_job,
    "cumulative_payments_first_1000": payments.first_1000_job,
    "restore_missing_payments": annuities.restore_job,
    "loan_payment_totals": payments.totals_job,
    "loan_yearly_interest_share": payments.yearly_interest_job,
    "loan_portfolio_by_month": payments.portfolio_job,
    "payment_schedule_checks": payments.checks_job,
    "route_movies_by_bands": movies.route_job,
    "movie_band_counts": movies.band_counts_job,
    "best_rating_gate": movies.rating_gate_job,
    "seed_and_append_articles": articles.seed_and_append_job,
    "article_upsert": articles.upsert_job,
    "booking_mart": bookings.mart_job,
    "guest_booking_cohorts": bookings.guest_cohorts_job,
    "booking_lead_time": stays.lead_time_job,
    "hotel_occupancy_by_month": stays.occupancy_job,
    "booking_rejects": bookings.rejects_job,
    "booking_revenue_by_hotel_month": bookings.revenue_job,
    "approx_distinct_guests_per_hotel": bookings.approx_guests_job,
    "hotel_identity_clusters": bookings.hotel_clusters_job,
    "provider_temperature_report": weather.report_job,
    "classify_readings": weather.classify_job,
    "dedupe_redelivered_readings": weather.dedupe_job,
    "warm_cold_daily_counts": weather.warm_cold_job,
    "provider_disagreement": weather.disagreement_job,
    "provider_coverage": weather.coverage_job,
    "late_reading_report": weather.late_job,
    "weather_payload_quarantine": weather.quarantine_job,
    "approx_temperature_quantiles_by_city": weather.quantiles_job,
    "income_imputation_model": models.income_model_job,
    "purpose_category_model": models.purpose_model_job,
    "ticket_resolution_time_model": models.resolution_model_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rowsmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input <table>.parquet files")
    parser.add_argument("--out", help="write the result here as parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    from rowsmith.session import build_session

    spark = build_session(master=args.master, app_name=f"rowsmith {args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
