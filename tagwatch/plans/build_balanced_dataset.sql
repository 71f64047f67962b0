, sizes as (select room, activity, count(*) as n from examples group by all),
copies as (
    select e.reading_id, e.room, e.activity, c.copy
    from examples e join sizes s using (room, activity),
         lateral (select unnest(range(1, cast(ceil(3500.0 / s.n) as bigint) + 1)) as copy) c
),
ranked as (
    select *, row_number() over (
        partition by room, activity
        order by cast(('0x' || substr(md5(concat_ws(':', 12, reading_id, copy)), 1, 8)) as bigint), reading_id, copy
    ) as rk
    from copies
),
kept as (select room, activity, reading_id, count(*) as k from ranked where rk <= 3500 group by all),
per_class as (
    select room, activity, count(*) as distinct_examples, max(k) as max_kept, sum(k) as rows from kept group by all
)
select s.room, s.activity, s.n as source_examples, p.rows, cast(ceil(3500.0 / s.n) as integer) as copies_made,
       p.distinct_examples, cast(p.max_kept as integer) as max_kept_copies, s.n - p.distinct_examples as dropped_examples
from sizes s join per_class p using (room, activity)
