"""Catalogue of the named jobs and, where one exists, their reference SQL.

``JOBS`` maps a job name to its ``(spark, data_dir) -> DataFrame`` function;
``REFERENCE_SQL`` maps a job name to standard SQL over the same tables (one
view per extract) that states the same result.  The SQL is kept beside each
job as ``<NAME>_SQL`` and is used as an independent check of the job.
"""

from __future__ import annotations

from types import ModuleType

from ledgerline.plans import (
    audits, bank, costs, day_close, graphs, journal, ledger, maintenance, models, payroll, reversals, staff, statements,
    table_defaults, transfers,
)
from ledgerline.streaming import jobs as streams

_MODULE_JOBS: dict[ModuleType, list[str]] = {
    ledger: [
        "daily_transaction_report", "ledger_totals_by_account", "blank_descriptions",
        "ledger_distinct_kinds", "ledger_compound_filter", "account_history_lookup",
        "latest_rates", "currency_conversion", "suspicious_activity", "daily_limit_usage",
        "approx_amount_quantiles", "approx_distinct_counterparties", "approx_daily_active_accounts",
        "customer_limit_breaches", "dormant_accounts", "fx_publication_gaps",
    ],
    maintenance: [
        "customer_ingest", "ledger_ingest", "validated_daily_load", "department_unreferenced_delete",
        "staff_purge", "project_archive", "project_delete_cascade", "department_delete_set_null",
        "timesheet_month_replace", "staff_salary_review", "salary_review_audit",
        "staff_contact_backfill", "ledger_clustered_layout", "customer_bucketed_layout",
        "staff_derived_key_layout", "active_account_subset", "department_summary_refresh",
        "salary_batch_summary",
    ],
    transfers: [
        "transfer_validation", "transfer_settlement", "transfer_posting",
    ],
    payroll: [
        "salary_batch_items", "salary_batch_result", "payroll_repeat_payees",
    ],
    journal: [
        "journal_committed_changes", "journal_recovery", "account_snapshot_diff",
    ],
    graphs: [
        "money_flow_components", "reporting_chain", "effective_privileges",
    ],
    streams: [
        "ledger_stream_dedup", "ledger_stream_daily_volume", "account_balance_stream",
        "suspicious_activity_stream", "salary_batch_stream",
    ],
    models: [
        "transaction_anomaly_model", "customer_activity_segments",
    ],
    bank: [
        "account_balance_bands", "accounts_above_average_balance", "top_balances",
        "customer_balance_summary", "customer_display_fields", "customer_email_lookup",
        "customer_delete_restrict", "bank_integrity_check",
    ],
    staff: [
        "department_month_hours", "staff_salary_extremes", "department_average_salary",
        "large_departments", "department_headcount", "dept_statistics", "dept_dashboard",
        "dept_pay_profile", "project_hours", "employee_details", "project_overview",
        "high_earners", "project_stats", "high_budget_projects", "employee_workload",
        "staff_department_join", "staff_department_left_filtered", "department_project_full",
        "department_staff_orphans", "department_staff_projects_fanout", "staff_manager",
        "staff_assignment_projects", "restricted_staff_view", "departments_without_staff",
        "staff_with_assignments", "staff_on_active_projects", "staff_above_any",
        "unassigned_staff", "staff_customer_name_overlap", "contact_email_union",
        "staff_listing_order", "staff_missing_contact", "monthly_salary", "staff_tenure",
        "project_name_search", "high_earner_check_option", "department_budget_from_salaries",
        "project_deadline_extension", "staff_project_overlap", "project_info_lines",
    ],
    day_close: ["bank_day_close"],
    reversals: ["reversal_chains"],
    costs: ["project_labour_cost", "currency_revaluation"],
    statements: ["ledger_rate_audit", "account_monthly_statements"],
    audits: ["staff_integrity_check", "declared_limits_check"],
    table_defaults: ["first_account_opening", "project_created_date", "department_pay_floor"],
}

JOBS = {name: getattr(module, name) for module, names in _MODULE_JOBS.items() for name in names}

REFERENCE_SQL = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module, names in _MODULE_JOBS.items() for name in names
    if hasattr(module, f"{name.upper()}_SQL")
}
