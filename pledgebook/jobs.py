"""Registry of the batch jobs and reports that the CLI can run by name.

Each job takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.
"""

from pledgebook.audits import (
    closing_rates,
    exclusions,
    exports,
    keys,
    profile,
    run_diff,
    schedules,
)
from pledgebook.audits import dues as due_audits
from pledgebook.models import anomalies, lease_models, payment_models, segments
from pledgebook.plans import (
    backfill,
    delivery,
    export_load,
    lease_master,
    refresh,
    resume,
    status_history,
)
from pledgebook.portfolio import (
    audit_sample,
    availability,
    certificate,
    concentration,
    covenants,
    cross_default,
    cure,
    history,
    movements,
    runoff,
    summary,
    transfers,
)
from pledgebook.pricing import (
    credit_loss,
    present_value,
    reamortization,
    residuals,
    returns,
)
from pledgebook.servicing import (
    accounts,
    arrears,
    billing,
    cash,
    delinquency,
    payers,
    prepayments,
    settlement,
    unapplied,
)
from pledgebook.sources import lease_exports, run_requests
from pledgebook.valuation import dues, metrics_history, payments, principal, report

_ALL_JOBS = (
    report.lease_valuation,
    payments.cashflow_payments,
    dues.cashflow_waterfall,
    dues.lease_amounts_due,
    principal.lease_scheduled_principal,
    metrics_history.keymetrics_as_of,
    run_requests.run_request_check,
    lease_exports.export_header_check,
    resume.valuation_resume,
    backfill.valuation_requested_runs,
    delivery.funder_report_delivery,
    refresh.valuation_incremental_refresh,
    lease_master.lease_master_upsert,
    status_history.lease_status_history,
    export_load.lease_export_load,
    exports.lease_export_diff,
    exports.export_file_verdicts,
    run_diff.valuation_run_diff,
    exclusions.lease_exclusion_reasons,
    exclusions.payment_application,
    keys.duplicate_key_audit,
    keys.broken_reference_audit,
    keys.cashflow_miscount_audit,
    schedules.schedule_integrity_audit,
    schedules.draw_reconciliation,
    schedules.schedule_resync_changes,
    due_audits.waterfall_formula_impact,
    due_audits.late_payment_restatement,
    due_audits.duplicate_payment_suspects,
    closing_rates.closing_fx_audit,
    profile.source_column_profile,
    certificate.borrowing_base_certificate,
    availability.facility_availability,
    cure.deficiency_cure_plan,
    covenants.covenant_compliance,
    summary.funder_collateral_summary,
    summary.portfolio_stratification,
    concentration.industry_concentration,
    concentration.capped_collateral_pool,
    concentration.top_lessee_exposures,
    cross_default.cross_default_exposure,
    movements.fx_sensitivity,
    movements.collateral_rollforward,
    movements.report_archive_trend,
    history.collateral_history,
    transfers.pledge_transfers,
    audit_sample.collateral_audit_sample,
    runoff.runoff_ladder,
    settlement.instalment_settlement,
    arrears.arrears_aging,
    arrears.late_payment_streaks,
    arrears.vintage_curves,
    delinquency.delinquency_roll_rates,
    delinquency.delinquency_projection,
    accounts.lease_ledger,
    accounts.oldest_first_allocation,
    billing.unbilled_cashflows,
    unapplied.unapplied_cash_matches,
    prepayments.prepayment_speeds,
    cash.monthly_collections_usd,
    cash.vat_monthly_position,
    payers.approx_payment_delay_quantiles,
    payers.approx_paying_leases,
    credit_loss.expected_credit_loss,
    present_value.lease_present_value,
    returns.lease_irr,
    returns.realised_pool_irr,
    residuals.residual_value_realisation,
    reamortization.schedule_reamortization,
    lease_models.charge_off_model,
    lease_models.irr_imputation,
    payment_models.late_instalment_model,
    payment_models.collections_forecast,
    segments.lease_segments,
    anomalies.payment_anomaly_scores,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
