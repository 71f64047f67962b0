, kinds as (
    select 'reading' as split_by, e.*, u_ < 0.8 as is_train from examples e
    union all
    select 'trial' as split_by, e.*, tu_ < 0.8 as is_train from examples e
),
train as (
    select distinct split_by, room, time_s, acc_frontal, acc_vertical, acc_lateral, antenna_id, rssi, phase, frequency, activity
    from kinds where is_train
),
test as (select * from kinds where not is_train),
leaked as (
    select t.split_by, t.room, count(*) as n from test t
    where exists (
        select 1 from train x
        where x.split_by = t.split_by and x.room = t.room and x.time_s = t.time_s and x.acc_frontal = t.acc_frontal
          and x.acc_vertical = t.acc_vertical and x.acc_lateral = t.acc_lateral and x.antenna_id = t.antenna_id
          and x.rssi = t.rssi and x.phase = t.phase and x.frequency = t.frequency and x.activity = t.activity
    )
    group by all
),
tests as (select split_by, room, count(*) as n from test group by all),
grid as (select distinct room, k.split_by from examples, (select unnest(['reading', 'trial']) as split_by) k)
select g.room, g.split_by, coalesce(t.n, 0) as test_examples, coalesce(l.n, 0) as leaked_examples,
       case when coalesce(t.n, 0) > 0 then coalesce(l.n, 0) / t.n end as leaked_share
from grid g left join tests t using (room, split_by) left join leaked l using (room, split_by)
