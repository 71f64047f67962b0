, wide as (
    select room, count(*) as examples,
        min(time_s) a1, max(time_s) b1, min(acc_frontal) a2, max(acc_frontal) b2,
        min(acc_vertical) a3, max(acc_vertical) b3, min(acc_lateral) a4, max(acc_lateral) b4,
        min(antenna_id)::double a5, max(antenna_id)::double b5, min(rssi) a6, max(rssi) b6,
        min(phase) a7, max(phase) b7, min(frequency) a8, max(frequency) b8
    from examples group by room
)
select room, 'time_s' as feature, a1 as min_value, b1 as max_value, examples from wide
union all select room, 'acc_frontal', a2, b2, examples from wide
union all select room, 'acc_vertical', a3, b3, examples from wide
union all select room, 'acc_lateral', a4, b4, examples from wide
union all select room, 'antenna_id', a5, b5, examples from wide
union all select room, 'rssi', a6, b6, examples from wide
union all select room, 'phase', a7, b7, examples from wide
union all select room, 'frequency', a8, b8, examples from wide
