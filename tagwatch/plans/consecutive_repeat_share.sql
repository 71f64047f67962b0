, ordered as (
    select room, trial_id, acc_frontal, acc_vertical, acc_lateral,
        lag(acc_frontal) over w as pf, lag(acc_vertical) over w as pv, lag(acc_lateral) over w as pl,
        row_number() over w as rn
    from room_readings
    window w as (partition by trial_id order by line_no, reading_id)
),
agg as (
    select room, count(*) filter (where rn > 1) as pairs,
        count(*) filter (where rn > 1 and acc_frontal is not distinct from pf and acc_vertical is not distinct from pv
                         and acc_lateral is not distinct from pl) as repeated_pairs
    from ordered group by room
)
select room, pairs, repeated_pairs, case when pairs > 0 then repeated_pairs / pairs end as share from agg
