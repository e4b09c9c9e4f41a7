"""DuckDB statements of the analyses' results, written plainly over the raw tables."""

_USAGE = """usage_fact as (
  select user_id, cast(event_ts as date) as day from usage_events group by all
)"""
_REVENUE = """revenue as (
  select s.user_id, date_trunc('month', s.period_month)::date as month, s.mrr_amount - coalesce(r.amount, 0) as net
  from subscriptions s left join (
    select subscription_id, period_month, sum(refund_amount) as amount from refunds group by all
  ) r using (subscription_id, period_month)
)"""
_EVENTS = """events_once as (
  select event_id, min(e.event_ts)::date as day, min(e.user_id) as user_id, min(e.storage_bytes) as bytes, min(a.arrived_at) as arrived
  from usage_events e join usage_arrivals a using (event_id) group by event_id
)"""

MRR_MOVEMENTS_SQL = f"""
with {_REVENUE},
monthly as (select user_id, month, coalesce(round(sum(net), 2), 0) as n from revenue group by all),
months as (select unnest(generate_series(min(month), max(month), interval 1 month))::date as month from monthly),
steps as (
  select m.month, u.user_id, coalesce(x.n, 0) as n
  from months m cross join (select distinct user_id from monthly) u
  left join monthly x on x.month = m.month and x.user_id is not distinct from u.user_id
),
pairs as (
  select *, lag(n, 1, 0) over (partition by user_id order by month) as p,
    coalesce(max(n) over (partition by user_id order by month rows between unbounded preceding and 1 preceding), 0) as best
  from steps
)
select month as month_start, sum(p) as opening_mrr,
  sum(case when n > 0 and p <= 0 and best <= 0 then n - p else 0 end) as new_mrr,
  sum(case when n > 0 and p <= 0 and best > 0 then n - p else 0 end) as reactivated_mrr,
  sum(case when n > p and p > 0 then n - p else 0 end) as expansion_mrr,
  sum(case when p > n and n > 0 then n - p else 0 end) as contraction_mrr,
  sum(case when p > 0 and n <= 0 then n - p else 0 end) as churned_mrr,
  sum(case when p <= 0 and n <= 0 then n - p else 0 end) as adjustment_mrr,
  sum(n) as closing_mrr
from pairs group by month
"""

METRICS_BY_SEGMENT_SQL = f"""
with {_USAGE}, {_REVENUE},
segments as (
  select distinct user_id, coalesce(nullif(upper(trim(country, ' ')), ''), 'unknown') as country,
    coalesce(nullif(lower(trim(split_part(acquisition_channel, '?', 1), ' ')), ''), 'unknown') as channel
  from users
),
facts as (
  select date_trunc('month', day)::date as month, user_id as active, null as paying, null as net, user_id from usage_fact
  union all select month, null, user_id, net, user_id from revenue
)
select month as metric_time, coalesce(country, 'unknown') as country, coalesce(channel, 'unknown') as acquisition_channel,
  count(distinct active) as active_users, count(distinct paying) as paying_users,
  count(distinct paying) / nullif(count(distinct active), 0)::double as paid_conversion, coalesce(sum(net), 0)::double as net_mrr
from facts left join segments using (user_id) group by 1, 2, 3
"""

COHORT_RETENTION_SQL = f"""
with {_USAGE},
cohorts as (select distinct user_id, date_trunc('month', signup_date)::date as cohort from users where signup_date is not null),
months as (select unnest(generate_series(date '2025-07-01', date '2026-03-01', interval 1 month))::date as month),
active as (select distinct user_id, date_trunc('month', day)::date as month from usage_fact)
select cohort as cohort_month, m.month as activity_month, date_diff('month', cohort, m.month)::integer as months_since,
  count(*) as cohort_size, count(a.user_id) as active_users, count(a.user_id) / count(*)::double as retention
from cohorts c join months m on m.month >= c.cohort left join active a on a.user_id = c.user_id and a.month = m.month
group by 1, 2, 3
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
with {_EVENTS},
begun as (select day, min(arrived) as since from events_once group by day),
latest as (
  select e.event_id, e.day, greatest(coalesce(max(b.day) - e.day, 0), 0) as behind
  from events_once e left join begun b on b.since < e.arrived group by e.event_id, e.day
)
select day as event_date, count(*) as events, count(*) filter (behind > 0) as late_events,
  count(*) filter (behind > 0) / count(*)::double as late_share, max(behind)::integer as max_days_behind
from latest group by day
"""

USAGE_RESTATEMENTS_SQL = f"""
with {_EVENTS},
loads as (select distinct day, arrived::date as load_date from events_once),
peaks as (
  select l.day, l.load_date, e.user_id, max(e.bytes) as peak
  from loads l join events_once e on e.day = l.day and e.arrived::date <= l.load_date group by all
)
select day as date_day, load_date, count(user_id) as active_users, sum(peak)::double / 1e9 as storage_gb,
  load_date = max(load_date) over (partition by day) as is_final
from peaks group by day, load_date
"""

QUARANTINE_RAW_ROWS_SQL = """
with judged as (
  select 'users' as table_name, 'accepted' as outcome from (select distinct user_id from users)
  union all select 'refunds', 'accepted' from (select distinct refund_id from refunds)
  union all select 'usage_events', case when user_id is null then 'missing_user'
      when user_id not in (select user_id from users where user_id is not null) then 'unknown_user'
      when event_ts::date not between date '2025-07-01' and date '2026-03-31' then 'outside_calendar' else 'accepted' end
    from (select distinct on (event_id) * from usage_events)
  union all select 'subscriptions', case when mrr_amount is null then 'missing_amount'
      when plan_id not in ('free', 'plus', 'pro', 'team') then 'unknown_plan' else 'accepted' end
    from (select distinct on (subscription_id) * from subscriptions)
  union all select 'users', 'duplicate' from (select row_number() over (partition by user_id) as n from users) where n > 1
  union all select 'refunds', 'duplicate' from (select row_number() over (partition by refund_id) as n from refunds) where n > 1
  union all select 'usage_events', 'duplicate' from (select row_number() over (partition by event_id) as n from usage_events) where n > 1
  union all select 'subscriptions', 'duplicate' from (select row_number() over (partition by subscription_id) as n from subscriptions) where n > 1
)
select table_name, outcome, count(*) as row_count from judged group by all
"""

ACTIVE_USERS_EXACT_SQL = f"""
with {_USAGE},
days as (select distinct day from usage_fact)
select 'day' as grain, day as metric_time, count(distinct user_id)::double as active_users from usage_fact group by day
union all select 'week', date_trunc('week', day)::date, count(distinct user_id) from usage_fact group by 2
union all select 'month', date_trunc('month', day)::date, count(distinct user_id) from usage_fact group by 2
union all select 'rolling_28_days', d.day, count(distinct user_id)
  from days d join usage_fact u on u.day between d.day - 27 and d.day group by d.day
"""

USAGE_SESSIONS_SQL = """
with once as (select distinct event_id, user_id, event_ts from usage_events where user_id is not null),
marked as (
  select *, case when event_ts - lag(event_ts) over by_time <= interval 30 minute then 0 else 1 end as starts
  from once window by_time as (partition by user_id order by event_ts, event_id)
),
numbered as (select *, sum(starts) over (partition by user_id order by event_ts, event_id) as session from marked)
select user_id, min(event_ts) as session_start, max(event_ts) as session_end, count(*) as events
from numbered group by user_id, session
"""

ACTIVE_USER_MOVEMENTS_SQL = f"""
with {_USAGE},
days as (select unnest(generate_series(min(day), max(day), interval 1 day))::date as day from usage_fact),
audience as (
  select distinct d.day, u.user_id from days d join usage_fact u on u.day between d.day - 27 and d.day where u.user_id is not null
),
first_use as (select user_id, min(day) as first_day from usage_fact group by user_id),
moves as (
  select coalesce(a.day, b.day + 1) as day, a.user_id is not null as is_in, b.user_id is not null as was_in, f.first_day = a.day as is_new
  from audience a full join audience b on a.user_id = b.user_id and a.day = b.day + 1
  left join first_use f on f.user_id = a.user_id
)
select d.day as date_day, count_if(was_in) as opening_users, count_if(is_in and not was_in and is_new) as new_users,
  count_if(is_in and not was_in and not is_new) as returning_users, count_if(was_in and not is_in) as lapsed_users,
  count_if(is_in) as closing_users
from days d left join moves m using (day) group by d.day
"""

USAGE_BY_PLAN_SQL = """
with fact as (select user_id, event_ts::date as day, max(storage_bytes) as bytes from usage_events group by all),
charges as (
  select *, coalesce(nullif(lower(trim(plan_id)), ''), 'unknown') as plan from subscriptions where user_id is not null
),
used as (
  select *, coalesce((
    select c.plan from charges c where c.user_id = f.user_id and c.period_month <= f.day
    order by c.period_month desc, c.subscription_id desc limit 1), 'free') as plan
  from fact f
)
select date_trunc('month', day)::date as month_start, plan, count(distinct user_id) as active_users, count(*) as active_days,
  coalesce(sum(bytes), 0) / 1e9 as storage_gb
from used group by 1, 2
"""

CHECK_DAILY_VOLUME_SQL = """
with counts as (select event_ts::date as day, count(distinct event_id) as n from usage_events group by 1),
days as (
  select d.day::date as day, coalesce(n, 0) as n
  from (select unnest(generate_series(min(day), greatest(max(day), date '2026-03-31'), interval 1 day)) as day from counts) d
  left join counts c on c.day = d.day
),
pairs as (
  select d.day, b.n from days d join days b
    on b.day between d.day - 56 and d.day - 1 and (d.day - b.day) % 7 = 0 and b.day between date '2025-07-01' and date '2026-03-31'
),
usual as (select day, median(n) as expected from pairs group by day having count(*) >= 4),
spreads as (select day, any_value(expected) as expected, median(abs(n - expected)) as spread from pairs join usual using (day) group by day)
select d.day as event_date, d.n as events, expected as expected_events, spread,
  case when d.day > date '2026-03-31' then 'future' when expected is null then 'no_baseline'
    when d.n < expected - greatest(5 * spread, expected / 4) then 'low'
    when d.n > expected + greatest(5 * spread, expected / 4) then 'high' else 'ok' end as status
from days d left join spreads using (day)
"""
