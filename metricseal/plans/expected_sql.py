"""DuckDB statements that state what the named jobs return for the shipped workload.

They are written independently of the Spark plans, directly over the raw tables
(registered as views named users, usage_events, subscriptions, refunds,
metric_registry and metric_definitions), and serve as a second derivation to
test the jobs against. Dates are those of the shipped workload: as-of
2026-03-31, calendar 2025-07-01 up to but excluding 2026-04-01. Money is summed
as decimal(38,10), as the jobs do, so both sides are exact.
"""

USAGE_FACT = """
select user_id, cast(event_ts as date) as date_day, 1::integer as is_active,
       max(storage_bytes) as storage_bytes_day
from usage_events group by user_id, cast(event_ts as date)
"""

REFUND_SUMS = """
select subscription_id, period_month,
       sum(cast(refund_amount as decimal(38,10)))::double as refund_amount
from refunds group by subscription_id, period_month
"""

REVENUE_FACT = f"""
select s.subscription_id, s.user_id, s.plan_id, s.period_month as month_start, s.mrr_amount,
       coalesce(r.refund_amount, 0.0) as refund_amount,
       s.mrr_amount - coalesce(r.refund_amount, 0.0) as net_amount
from subscriptions s left join ({REFUND_SUMS}) r
  on s.subscription_id = r.subscription_id and s.period_month = r.period_month
"""

CALENDAR = """
select cast(d as date) as date_day, cast(d as date) as day,
       cast(date_trunc('week', d) as date) as week_start,
       cast(date_trunc('month', d) as date) as month_start
from range(timestamp '2025-07-01', timestamp '2026-04-01', interval 1 day) t(d)
"""

STG_USERS_SQL = "select user_id, signup_date, country, acquisition_channel from users"
STG_USAGE_EVENTS_SQL = """
select event_id, user_id, event_ts, cast(event_ts as date) as event_date, event_type, storage_bytes
from usage_events
"""
STG_SUBSCRIPTIONS_SQL = "select subscription_id, user_id, plan_id, period_month, mrr_amount from subscriptions"
STG_REFUNDS_SQL = "select refund_id, subscription_id, period_month, refund_amount from refunds"
DIM_USER_SQL = STG_USERS_SQL

LOAD_RAW_TABLES_SQL = """
select 'users' as table_name, count(*)::bigint as row_count from users
union all select 'usage_events', count(*)::bigint from usage_events
union all select 'subscriptions', count(*)::bigint from subscriptions
union all select 'refunds', count(*)::bigint from refunds
"""

METRIC_REGISTRY_SQL = "select metric, owner, grain, kind, definition_file from metric_registry"
METRIC_CATALOG_SQL = "select distinct metric from metric_definitions where metric is not null"

FCT_USAGE_DAILY_SQL = USAGE_FACT
USER_DAILY_ACTIVITY_SQL = f"""
select user_id, date_day as event_date, is_active, storage_bytes_day from ({USAGE_FACT})
"""
REFUNDS_BY_PERIOD_SQL = REFUND_SUMS
FCT_SUBSCRIPTION_REVENUE_SQL = REVENUE_FACT
SUBSCRIPTION_MONTHS_SQL = f"""
select subscription_id, user_id, plan_id, month_start as period_month, mrr_amount, refund_amount, net_amount
from ({REVENUE_FACT})
"""

ENTITY_KEYS_SQL = f"""
select user_id, date_day, is_active, storage_bytes_day,
       cast(user_id as varchar) || '-' || strftime(date_day, '%Y-%m-%d') as usage_row_key
from ({USAGE_FACT})
"""

ACTIVE_USAGE_SQL = f"select * from ({USAGE_FACT}) where is_active = 1"

USAGE_CALENDAR_SQL = f"""
select f.user_id, f.date_day, f.is_active, f.storage_bytes_day, c.week_start, c.month_start
from ({USAGE_FACT}) f join ({CALENDAR}) c on f.date_day = c.date_day
"""

MONTH_ALIGNMENT_SQL = f"""
with m as (select distinct month_start from ({CALENDAR})),
a as (select cast(date_trunc('month', date_day) as date) as month_start,
             count(distinct user_id) as active_users
      from ({USAGE_FACT}) where is_active = 1 group by 1),
p as (select month_start, count(distinct user_id) as paying_users from ({REVENUE_FACT}) group by 1)
select m.month_start, coalesce(a.active_users, 0)::bigint as active_users,
       coalesce(p.paying_users, 0)::bigint as paying_users
from m left join a on m.month_start = a.month_start left join p on m.month_start = p.month_start
"""

MONTHLY_NET = f"""
select month_start, sum(cast(net_amount as decimal(38,10)))::double as net
from ({REVENUE_FACT}) group by month_start
"""

PRIOR_PERIOD_SQL = f"""
with m as ({MONTHLY_NET})
select c.month_start, c.net as current_net, p.net as prior_net
from m c join m p on cast(c.month_start - interval 1 month as date) = p.month_start
"""

BUILD_STAR_SCHEMA_SQL = f"""
select 'dim_user' as table_name, count(*)::bigint as row_count from users
union all select 'dim_date', count(*)::bigint from ({CALENDAR})
union all select 'dim_plan', 4::bigint
union all select 'fct_usage_daily', count(*)::bigint from ({USAGE_FACT})
union all select 'fct_subscription_revenue', count(*)::bigint from subscriptions
"""

# Governed series, straight from the declared meaning of each metric.
DAU_SQL = f"""
select date_day as metric_time, count(distinct user_id)::double as value
from ({USAGE_FACT}) group by 1 order by 1
"""
WAU_SQL = f"""
select cast(date_trunc('week', date_day) as date) as metric_time, count(distinct user_id)::double as value
from ({USAGE_FACT}) group by 1 order by 1
"""
MAU_SQL = f"""
select cast(date_trunc('month', date_day) as date) as metric_time, count(distinct user_id)::double as value
from ({USAGE_FACT}) group by 1 order by 1
"""
STORAGE_GB_ACTIVE_SQL = f"""
select date_day as metric_time, (sum(storage_bytes_day) / 1e9)::double as value
from ({USAGE_FACT}) group by 1 order by 1
"""
PAYING_USERS_MONTHLY_SQL = f"""
select cast(date_trunc('month', month_start) as date) as metric_time, count(distinct user_id)::double as value
from ({REVENUE_FACT}) group by 1 order by 1
"""
NET_MRR_SQL = f"""
select cast(date_trunc('month', month_start) as date) as metric_time,
       sum(cast(net_amount as decimal(38,10)))::double as value
from ({REVENUE_FACT}) group by 1 order by 1
"""
NET_MRR_GROSS_VARIANT_SQL = f"""
select cast(date_trunc('month', month_start) as date) as metric_time,
       sum(cast(mrr_amount as decimal(38,10)))::double as value
from ({REVENUE_FACT}) group by 1 order by 1
"""
PAID_CONVERSION_SQL = f"""
with p as ({PAYING_USERS_MONTHLY_SQL}), m as ({MAU_SQL})
select coalesce(p.metric_time, m.metric_time) as metric_time,
       case when m.value = 0 then null else p.value / m.value end as value
from p full join m on p.metric_time = m.metric_time order by 1
"""
NET_REVENUE_MOM_SQL = f"""
with n as ({NET_MRR_SQL})
select n.metric_time, case when p.value = 0 then null else n.value / p.value end as value
from n left join n p on p.metric_time = cast(n.metric_time - interval 1 month as date)
order by 1
"""

GOVERNED_VALUES_SQL = f"""
select 'dau' as metric, * from ({DAU_SQL})
union all select 'wau', * from ({WAU_SQL})
union all select 'mau', * from ({MAU_SQL})
union all select 'storage_gb_active', * from ({STORAGE_GB_ACTIVE_SQL})
union all select 'paying_users_monthly', * from ({PAYING_USERS_MONTHLY_SQL})
union all select 'paid_conversion', * from ({PAID_CONVERSION_SQL})
union all select 'net_mrr', * from ({NET_MRR_SQL})
union all select 'net_revenue_mom', * from ({NET_REVENUE_MOM_SQL})
"""

GOVERNED_TOTALS_SQL = f"""
with t as (select metric, sum(cast(value as decimal(38,10)))::double as semantic_value
           from ({GOVERNED_VALUES_SQL}) group by metric)
select c.metric, t.semantic_value from ({METRIC_CATALOG_SQL}) c left join t on c.metric = t.metric
"""

METRIC_VIEW_ACTIVE_USERS_SQL = f"""
select date_day as activity_day, count(distinct user_id)::bigint as active_users,
       sum(storage_bytes_day) / 1e9 as storage_gb_active
from ({USAGE_FACT}) group by 1
"""
METRIC_VIEW_NET_MRR_SQL = f"""
select month_start as revenue_month, sum(cast(net_amount as decimal(38,10)))::double as net_mrr
from ({REVENUE_FACT}) group by 1
"""

# Golden series.
GOLDEN_DAU_SQL = f"""
select 'dau' as metric, date_day as grain_date, count(distinct user_id)::double as reference_value
from ({USAGE_FACT}) where is_active = 1 group by date_day
"""
GOLDEN_WAU_SQL = f"""
select 'wau' as metric, week_start as grain_date, count(distinct user_id)::double as reference_value
from ({USAGE_CALENDAR_SQL}) where is_active = 1 group by week_start
"""
GOLDEN_MAU_SQL = f"""
select 'mau' as metric, month_start as grain_date, count(distinct user_id)::double as reference_value
from ({USAGE_CALENDAR_SQL}) where is_active = 1 group by month_start
"""
GOLDEN_NET_MRR_SQL = f"""
select 'net_mrr' as metric, month_start as grain_date, net as reference_value from ({MONTHLY_NET})
"""
GOLDEN_PAYING_USERS_SQL = f"""
select 'paying_users_monthly' as metric, month_start as grain_date,
       count(distinct user_id)::double as reference_value
from ({REVENUE_FACT}) group by month_start
"""
GOLDEN_PAID_CONVERSION_SQL = f"""
select 'paid_conversion' as metric, month_start as grain_date,
       case when active_users = 0 then null when paying_users = 0 then 0.0
            else paying_users::double / active_users end as reference_value
from ({MONTH_ALIGNMENT_SQL})
"""
GOLDEN_NET_REVENUE_MOM_SQL = f"""
select 'net_revenue_mom' as metric, month_start as grain_date,
       case when prior_net = 0 then null else current_net / prior_net end as reference_value
from ({PRIOR_PERIOD_SQL})
"""
GOLDEN_STORAGE_GB_SQL = f"""
select 'storage_gb_active' as metric, date_day as grain_date,
       (sum(storage_bytes_day) / 1e9)::double as reference_value
from ({USAGE_FACT}) where is_active = 1 group by date_day
"""
GOLDEN_VALUES_SQL = f"""
{GOLDEN_DAU_SQL} union all {GOLDEN_WAU_SQL} union all {GOLDEN_MAU_SQL}
union all {GOLDEN_NET_MRR_SQL} union all {GOLDEN_PAYING_USERS_SQL}
union all {GOLDEN_PAID_CONVERSION_SQL} union all {GOLDEN_NET_REVENUE_MOM_SQL}
union all {GOLDEN_STORAGE_GB_SQL}
"""
GOLDEN_TOTALS_SQL = f"""
select metric, sum(cast(reference_value as decimal(38,10)))::double as reference_value
from ({GOLDEN_VALUES_SQL}) group by metric
"""
REFUND_TOTAL_SQL = f"""
select sum(cast(refund_amount as decimal(38,10)))::double as refund_total from ({REVENUE_FACT})
"""

# Freshness.
SOURCE_STATS_SQL = f"""
select 'fct_usage_daily' as source_name, max(date_day) as max_event_date, count(*)::bigint as row_count
from ({USAGE_FACT})
union all
select 'fct_subscription_revenue', max(month_start), count(*)::bigint from ({REVENUE_FACT})
"""
SOURCE_FRESHNESS_SQL = f"""
select source_name, max_event_date, row_count,
       (date '2026-03-31' - max_event_date)::integer as lag_days,
       (date '2026-03-31' - max_event_date) <= 2 as is_fresh
from ({SOURCE_STATS_SQL})
"""
CHECK_FRESHNESS_SQL = f"""
select * from ({SOURCE_FRESHNESS_SQL}) where source_name = 'fct_usage_daily' and not is_fresh
"""

# Data checks.
CHECK_NOT_NULL_SQL = f"select * from ({STG_USAGE_EVENTS_SQL}) where user_id is null"
CHECK_UNIQUE_SQL = """
select event_id, count(*)::bigint as n from usage_events
where event_id is not null group by event_id having count(*) > 1
"""
CHECK_RELATIONSHIPS_SQL = f"""
select * from ({STG_USAGE_EVENTS_SQL}) e
where e.user_id is not null and not exists (select 1 from users u where u.user_id = e.user_id)
"""
CHECK_USAGE_DATES_IN_CALENDAR_SQL = f"""
select * from ({USAGE_FACT})
where date_day is not null and (date_day < date '2025-07-01' or date_day >= date '2026-04-01')
"""
EXPECTED_REVENUE = f"""
select s.subscription_id, s.period_month as month_start,
       round(coalesce(r.refund_amount, 0.0), 2) as refund_amount,
       round(s.mrr_amount - coalesce(r.refund_amount, 0.0), 2) as net_amount
from subscriptions s left join ({REFUND_SUMS}) r
  on s.subscription_id = r.subscription_id and s.period_month = r.period_month
"""
ACTUAL_REVENUE = f"""
select subscription_id, month_start, round(refund_amount, 2) as refund_amount,
       round(net_amount, 2) as net_amount from ({REVENUE_FACT})
"""
CHECK_EXPECTED_ROWS_SQL = f"""
select *, 'missing' as side from (({EXPECTED_REVENUE}) except all ({ACTUAL_REVENUE}))
union all
select *, 'unexpected' as side from (({ACTUAL_REVENUE}) except all ({EXPECTED_REVENUE}))
"""
UNMATCHED_REFUNDS_SQL = """
select r.refund_id, r.subscription_id, r.period_month, r.refund_amount,
       case when exists (select 1 from subscriptions s where s.subscription_id = r.subscription_id)
            then 'other_month' else 'no_charge' end as reason
from refunds r
where not exists (select 1 from subscriptions s
                  where s.subscription_id = r.subscription_id and s.period_month = r.period_month)
"""


def _nulls(table: str, column: str, source: str) -> str:
    return (
        f"select '{table}' as table_name, 'not_null' as check_name, '{column}' as column_name, "
        f"count(*)::bigint as failures from ({source}) where {column} is null"
    )


def _repeats(table: str, column: str, source: str) -> str:
    return (
        f"select '{table}', 'unique', '{column}', count(*)::bigint from "
        f"(select {column} from ({source}) where {column} is not null group by {column} having count(*) > 1)"
    )


def _orphans(table: str, column: str, source: str, parent: str, parent_column: str) -> str:
    return (
        f"select '{table}', 'relationships', '{column}', count(*)::bigint from ({source}) c "
        f"where c.{column} is not null and not exists "
        f"(select 1 from ({parent}) p where p.{parent_column} = c.{column})"
    )


_PLANS = "select * from (values ('free'), ('plus'), ('pro'), ('team')) t(plan_id)"
_SOURCES = {
    "stg_users": STG_USERS_SQL,
    "stg_usage_events": STG_USAGE_EVENTS_SQL,
    "stg_subscriptions": STG_SUBSCRIPTIONS_SQL,
    "stg_refunds": STG_REFUNDS_SQL,
    "user_daily_activity": USER_DAILY_ACTIVITY_SQL,
    "subscription_months": SUBSCRIPTION_MONTHS_SQL,
    "dim_date": CALENDAR,
    "dim_user": DIM_USER_SQL,
    "dim_plan": _PLANS,
    "fct_usage_daily": USAGE_FACT,
    "fct_subscription_revenue": REVENUE_FACT,
    "golden_values": GOLDEN_VALUES_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
}

QUALITY_REPORT_SQL = (
    "select *, case when failures = 0 then 'PASS' else 'FAIL' end as status from ("
    + "\nunion all\n".join(
        [
            _nulls(t, c, _SOURCES[t])
            for t, c in [
                ("stg_users", "user_id"),
                ("stg_usage_events", "event_id"),
                ("stg_usage_events", "user_id"),
                ("stg_subscriptions", "subscription_id"),
                ("stg_refunds", "refund_id"),
                ("user_daily_activity", "user_id"),
                ("subscription_months", "net_amount"),
                ("dim_date", "date_day"),
                ("dim_user", "user_id"),
                ("dim_plan", "plan_id"),
                ("fct_usage_daily", "user_id"),
                ("fct_usage_daily", "date_day"),
                ("fct_subscription_revenue", "net_amount"),
                ("golden_values", "metric"),
                ("golden_values", "reference_value"),
                ("source_freshness", "source_name"),
            ]
        ]
        + [
            _repeats(t, c, _SOURCES[t])
            for t, c in [
                ("stg_users", "user_id"),
                ("stg_usage_events", "event_id"),
                ("stg_subscriptions", "subscription_id"),
                ("stg_refunds", "refund_id"),
                ("dim_date", "date_day"),
                ("dim_user", "user_id"),
                ("dim_plan", "plan_id"),
                ("source_freshness", "source_name"),
            ]
        ]
        + [
            _orphans(t, c, _SOURCES[t], _SOURCES[p], pc)
            for t, c, p, pc in [
                ("stg_usage_events", "user_id", "stg_users", "user_id"),
                ("fct_usage_daily", "user_id", "dim_user", "user_id"),
                ("fct_usage_daily", "date_day", "dim_date", "date_day"),
                ("fct_subscription_revenue", "plan_id", "dim_plan", "plan_id"),
            ]
        ]
        + [f"select 'source_freshness', 'freshness', 'is_fresh', count(*)::bigint from ({CHECK_FRESHNESS_SQL})"]
    )
    + ")"
)

# Gates.
GOVERNANCE_GATE_SQL = """
with r as (select distinct metric from metric_registry where metric is not null),
d as (select distinct metric from metric_definitions where metric is not null),
a as (select
        (select count(*) from (select metric from r union select metric from d)) as n,
        coalesce((select list_sort(list(metric)) from r where metric not in (select metric from d)), []) as undefined,
        coalesce((select list_sort(list(metric)) from d where metric not in (select metric from r)), []) as unregistered)
select 'governed' as name,
       case when len(undefined) = 0 and len(unregistered) = 0 then 'PASS' else 'FAIL' end as status,
       case when len(undefined) = 0 and len(unregistered) = 0
            then 'registry and definitions name the same ' || n || ' metrics'
            else concat_ws('; ',
                   case when len(undefined) > 0
                        then 'registered without definition: ' || array_to_string(undefined, ', ') end,
                   case when len(unregistered) > 0
                        then 'defined but not registered: ' || array_to_string(unregistered, ', ') end)
       end as detail
from a
"""

FRESHNESS_GATE_SQL = f"""
with reg as (select metric, grain,
                    case when grain = 'day' then 'fct_usage_daily' else 'fct_subscription_revenue' end as source_name
             from metric_registry),
f as ({SOURCE_FRESHNESS_SQL})
select reg.metric, 'fresh' as name,
       case when f.source_name is null then 'SKIP'
            when reg.grain = 'day' then case when coalesce(f.is_fresh, false) then 'PASS' else 'FAIL' end
            when f.lag_days <= 31 then 'PASS' else 'FAIL' end as status,
       case when f.source_name is null then 'no freshness row for ' || reg.source_name
            when reg.grain = 'day' then reg.source_name || ' lag ' || coalesce(cast(f.lag_days as varchar), 'unknown')
                 || ' days, fresh=' || coalesce(cast(f.is_fresh as varchar), 'unknown')
            else reg.source_name || ' lag ' || coalesce(cast(f.lag_days as varchar), 'unknown') || ' days (limit 31)'
       end as detail
from reg left join f on reg.source_name = f.source_name
"""

VARIANCE_PCT_SQL = f"""
select reg.metric, s.semantic_value, r.reference_value,
       case when r.reference_value = 0 then null
            else (s.semantic_value - r.reference_value) / r.reference_value * 100 end as variance_pct
from metric_registry reg
left join ({GOVERNED_TOTALS_SQL}) s on reg.metric = s.metric
left join ({GOLDEN_TOTALS_SQL}) r on reg.metric = r.metric
"""


def _agreement(s: str, r: str, kind: str) -> str:
    return f"""case when {s} is null or {r} is null then 'SKIP'
            when isnan({s}) or isnan({r}) then 'FAIL'
            when {kind} = 'count' then case when {s} = {r} then 'PASS' else 'FAIL' end
            when abs({s} - {r}) / (case when {r} = 0 then 1.0 else abs({r}) end) <= 1e-4 then 'PASS'
            else 'FAIL' end"""


CERTIFIED_STATUS_SQL = f"""
with v as ({VARIANCE_PCT_SQL}),
g as ({GOVERNANCE_GATE_SQL}),
f as ({FRESHNESS_GATE_SQL})
select reg.metric,
       (g.status = 'PASS' and f.status = 'PASS'
        and ({_agreement('v.semantic_value', 'v.reference_value', 'reg.kind')}) = 'PASS') as certified
from metric_registry reg cross join g
left join f on reg.metric = f.metric
left join v on reg.metric = v.metric
"""

UNCERTIFIED_METRICS_SQL = f"""
select reg.metric, reg.owner from metric_registry reg
join ({CERTIFIED_STATUS_SQL}) c on reg.metric = c.metric where not c.certified
"""

METRIC_PARITY_BY_PERIOD_SQL = f"""
with gv as ({GOVERNED_VALUES_SQL}), gd as ({GOLDEN_VALUES_SQL}),
j as (select coalesce(gv.metric, gd.metric) as metric, coalesce(gv.metric_time, gd.grain_date) as grain_date,
             gv.value as semantic_value, gd.reference_value
      from gv full join gd on gv.metric = gd.metric and gv.metric_time = gd.grain_date)
select j.metric, j.grain_date, j.semantic_value, j.reference_value,
       case when j.reference_value = 0 then null
            else (j.semantic_value - j.reference_value) / j.reference_value * 100 end as variance_pct,
       {_agreement('j.semantic_value', 'j.reference_value', 'reg.kind')} as status
from j join metric_registry reg on j.metric = reg.metric
"""

MATERIALIZE_SQL = REVENUE_FACT
CLUSTERED_WRITE_SQL = USAGE_FACT
