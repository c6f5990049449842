"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

Every function here loads the tables it needs with their declared schemas and
returns the lazy result DataFrame of one report, view, rule or job, with the
default parameters of the data set (observation window ending 2025-12-31, which
is also the as-of date of the recent-ticket window).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigilant.functions.common import OBS_END
from vigilant.operators import rules
from vigilant.plans import (analytics, audits, billing, capacity, forecasts, hotspots, jobs, journeys, models, purge,
                            receivables, repairs, reports, retention, revenue_changes, sketches, views)
from vigilant.session import work_dir
from vigilant.sources.tables import Tables, load_tables, read_table

AS_OF = OBS_END


def tables(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root)


# Views

def v_customer_base(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return views.v_customer_base(tables(spark, root), as_of)


def v_payments_enriched(spark: SparkSession, root: str) -> DataFrame:
    return views.v_payments_enriched(tables(spark, root))


def v_churn_drivers(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return views.v_churn_drivers(tables(spark, root), as_of)


def v_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return views.v_monthly_kpis(tables(spark, root))


# Reports

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_row_counts(tables(spark, root))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_kpis(tables(spark, root))


def churn_by_install_delay(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_by_install_delay(tables(spark, root))


def churn_by_ticket(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_by_ticket(tables(spark, root))


def churn_by_upsell(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_by_upsell(tables(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(tables(spark, root))


def top_lifetime_value(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return reports.top_lifetime_value(tables(spark, root), n)


def churn_driver_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_driver_matrix(tables(spark, root))


# Business rules

def price_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return rules.price_subscriptions(read_table(spark, root, "fee_quotes"))


def installation_sla(spark: SparkSession, root: str) -> DataFrame:
    return rules.installation_sla(read_table(spark, root, "install_forecasts"))


def service_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return rules.service_risk_scores(read_table(spark, root, "installations"))


def price_upsells(spark: SparkSession, root: str) -> DataFrame:
    return rules.price_upsells(read_table(spark, root, "upsells"))


def recurring_fee(spark: SparkSession, root: str) -> DataFrame:
    return rules.recurring_fee(tables(spark, root))


def onboarding_tickets(spark: SparkSession, root: str) -> DataFrame:
    return rules.onboarding_tickets(tables(spark, root))


def churn_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return rules.churn_risk_score(tables(spark, root))


def cancellation_window(spark: SparkSession, root: str, obs_end: dt.date = OBS_END) -> DataFrame:
    return rules.cancellation_window(tables(spark, root), obs_end)


def billing_schedule(spark: SparkSession, root: str, obs_end: dt.date = OBS_END) -> DataFrame:
    return rules.billing_schedule(tables(spark, root), obs_end)


# Analyses

def churn_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return analytics.churn_rate_by_segment(tables(spark, root))


def cohort_retention(spark: SparkSession, root: str, obs_end: dt.date = OBS_END) -> DataFrame:
    return analytics.cohort_retention(tables(spark, root), obs_end)


def tenure_survival_curve(spark: SparkSession, root: str,
                          obs_end: dt.date = OBS_END) -> DataFrame:
    return analytics.tenure_survival_curve(tables(spark, root), obs_end)


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_360(tables(spark, root))


def ltv_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ltv_by_segment(tables(spark, root))


def ticket_stats_by_issue_type(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ticket_stats_by_issue_type(tables(spark, root))


def daily_ticket_volume(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_ticket_volume(tables(spark, root))


def upsell_adoption_by_cohort(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return analytics.upsell_adoption_by_cohort(tables(spark, root), days)


def contract_renewals_due(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                          horizon_days: int = 60) -> DataFrame:
    return analytics.contract_renewals_due(tables(spark, root), as_of, horizon_days)


def fee_by_region_channel(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fee_by_region_channel(tables(spark, root))


def arpu_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.arpu_by_month(tables(spark, root))


def mrr_by_month(spark: SparkSession, root: str, obs_end: dt.date = OBS_END) -> DataFrame:
    return analytics.mrr_by_month(tables(spark, root), obs_end)


def billing_forecast(spark: SparkSession, root: str, obs_end: dt.date = OBS_END,
                     horizon_days: int = 90) -> DataFrame:
    return analytics.billing_forecast(tables(spark, root), obs_end, horizon_days)


def installation_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.installation_backlog_by_day(tables(spark, root))


def churn_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.churn_by_region_month(tables(spark, root))


def sla_breach_rate_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sla_breach_rate_by_region_month(tables(spark, root))


def revenue_at_risk_by_region(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_at_risk_by_region(tables(spark, root))


def ticket_resolution_sla(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ticket_resolution_sla(tables(spark, root))


def churn_by_term_position(spark: SparkSession, root: str) -> DataFrame:
    return analytics.churn_by_term_position(tables(spark, root))


def monthly_customer_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_customer_snapshots(tables(spark, root))


# Customer journeys and revenue changes

def customer_event_log(spark: SparkSession, root: str) -> DataFrame:
    return journeys.customer_event_log(tables(spark, root))


def churn_after_failed_charge(spark: SparkSession, root: str, obs_end: dt.date = OBS_END) -> DataFrame:
    return journeys.churn_after_failed_charge(tables(spark, root), obs_end)


def revenue_restatement_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_changes.revenue_restatement_by_month(tables(spark, root))


def mrr_movements_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_changes.mrr_movements_by_month(tables(spark, root))


def score_live_subscriptions(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return retention.score_live_subscriptions(tables(spark, root), as_of)


def churn_hazard_model(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return retention.churn_hazard_model(tables(spark, root), as_of)


def churn_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.churn_hotspots(tables(spark, root))


def predicted_customer_value(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return receivables.predicted_customer_value(tables(spark, root), as_of)


def install_capacity_by_region(spark: SparkSession, root: str) -> DataFrame:
    return capacity.install_capacity_by_region(tables(spark, root))


def install_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.install_forecast_accuracy(tables(spark, root))


# Payment ledger

def receivables_aging(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return receivables.receivables_aging(tables(spark, root), as_of)


def payment_reconciliation(spark: SparkSession, root: str,
                           obs_end: dt.date = OBS_END) -> DataFrame:
    return billing.payment_reconciliation(tables(spark, root), obs_end)


def revenue_leakage_by_month(spark: SparkSession, root: str,
                             obs_end: dt.date = OBS_END) -> DataFrame:
    return billing.revenue_leakage_by_month(tables(spark, root), obs_end)


def failed_payment_streaks(spark: SparkSession, root: str, min_streak: int = 2) -> DataFrame:
    return billing.failed_payment_streaks(tables(spark, root), min_streak)


def dunning_recovery(spark: SparkSession, root: str, grace_days: int = 7) -> DataFrame:
    return billing.dunning_recovery(tables(spark, root), grace_days)


def link_payment_retries(spark: SparkSession, root: str, retry_days: int = 10) -> DataFrame:
    return billing.link_payment_retries(tables(spark, root), retry_days)


def dunning_chain_summary(spark: SparkSession, root: str, retry_days: int = 10) -> DataFrame:
    return billing.dunning_chain_summary(tables(spark, root), retry_days)


def late_arrivals_report(spark: SparkSession, root: str, late_days: int = 3) -> DataFrame:
    return billing.late_arrivals_report(tables(spark, root), late_days)


# Data-quality audits

def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.data_quality_report(tables(spark, root))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.referential_integrity_report(tables(spark, root))


def subscription_status_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.subscription_status_audit(tables(spark, root))


def installation_sla_audit(spark: SparkSession, root: str, sla_days: int = 7) -> DataFrame:
    return audits.installation_sla_audit(tables(spark, root), sla_days)


def duplicate_records_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_records_report(tables(spark, root))


def cancellation_window_violations(spark: SparkSession, root: str,
                                   obs_end: dt.date = OBS_END) -> DataFrame:
    return audits.cancellation_window_violations(tables(spark, root), obs_end)


def category_variants_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.category_variants_report(tables(spark, root))


def fee_quote_pricing_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.fee_quote_pricing_audit(tables(spark, root))


def upsell_fee_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.upsell_fee_audit(tables(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.dataset_summary(tables(spark, root))


# Models and score evaluation

def risk_score_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return models.risk_score_evaluation(tables(spark, root))


def churn_score_deciles(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_score_deciles(tables(spark, root))


def calibrate_churn_intercept(spark: SparkSession, root: str) -> DataFrame:
    return models.calibrate_churn_intercept(tables(spark, root))


def fit_churn_model(spark: SparkSession, root: str) -> DataFrame:
    return models.fit_churn_model(tables(spark, root))


def churn_model_holdout_auc(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_model_holdout_auc(tables(spark, root))


def ticket_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    return models.ticket_propensity_model(tables(spark, root))


def estimate_fee_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return models.estimate_fee_adjustments(tables(spark, root))


# Approximate dashboards

def approx_paying_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_paying_customers_by_month(tables(spark, root))


def approx_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_resolution_quantiles(tables(spark, root))


def approx_delay_quantiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_delay_quantiles_by_region(tables(spark, root))


# Jobs that write their results to ``target``, replacing what an earlier run left there.
# Without a target, they use a fresh folder under the checkpoint folder.

def ingest_raw_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return jobs.ingest_raw_tables(spark, root, target or work_dir(spark, "ingest_raw_tables"))


def export_tables_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return jobs.export_tables_csv(tables(spark, root), target or work_dir(spark, "export_tables_csv"))


def export_views(spark: SparkSession, root: str, target: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    return jobs.export_views(tables(spark, root), as_of, target or work_dir(spark, "export_views"))


def analysis_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return jobs.analysis_run(tables(spark, root), target or work_dir(spark, "analysis_run"))


def billing_run(spark: SparkSession, root: str, target: str | None = None, obs_end: dt.date = OBS_END) -> DataFrame:
    return jobs.billing_run(tables(spark, root), target or work_dir(spark, "billing_run"), obs_end)


def repair_category_values(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return repairs.repair_category_values(tables(spark, root), target or work_dir(spark, "repair_category_values"))


def publish_clean_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return jobs.publish_clean_reports(tables(spark, root), target or work_dir(spark, "publish_clean_reports"))


def purge_former_customers(spark: SparkSession, root: str, target: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    return purge.purge_former_customers(tables(spark, root), target or work_dir(spark, "purge_former_customers"), as_of)
