, folded as (
    select *, cast(floor(u_ * 10) as integer) as fold from examples
),
rounds as (select unnest(range(10)) as round),
sides as (
    select r.round, f.*, case when f.fold = r.round then 'test' else 'train' end as side
    from folded f, rounds r
),
fit as (
    select room, round, side,
        min(time_s) as mn_time_s, max(time_s) as mx_time_s,
        min(acc_frontal) as mn_acc_frontal, max(acc_frontal) as mx_acc_frontal,
        min(acc_vertical) as mn_acc_vertical, max(acc_vertical) as mx_acc_vertical,
        min(acc_lateral) as mn_acc_lateral, max(acc_lateral) as mx_acc_lateral,
        min(antenna_id::double) as mn_antenna_id, max(antenna_id::double) as mx_antenna_id,
        min(rssi) as mn_rssi, max(rssi) as mx_rssi,
        min(phase) as mn_phase, max(phase) as mx_phase,
        min(frequency) as mn_frequency, max(frequency) as mx_frequency
    from sides group by room, round, side
)
select cast(e.round as integer) as round, e.reading_id, e.room, e.side,
    [case when g.mx_time_s = g.mn_time_s then 0.5 else (e.time_s - g.mn_time_s) * (1.0 / (g.mx_time_s - g.mn_time_s)) end,
        case when g.mx_acc_frontal = g.mn_acc_frontal then 0.5 else (e.acc_frontal - g.mn_acc_frontal) * (1.0 / (g.mx_acc_frontal - g.mn_acc_frontal)) end,
        case when g.mx_acc_vertical = g.mn_acc_vertical then 0.5 else (e.acc_vertical - g.mn_acc_vertical) * (1.0 / (g.mx_acc_vertical - g.mn_acc_vertical)) end,
        case when g.mx_acc_lateral = g.mn_acc_lateral then 0.5 else (e.acc_lateral - g.mn_acc_lateral) * (1.0 / (g.mx_acc_lateral - g.mn_acc_lateral)) end,
        case when g.mx_antenna_id = g.mn_antenna_id then 0.5 else (e.antenna_id::double - g.mn_antenna_id) * (1.0 / (g.mx_antenna_id - g.mn_antenna_id)) end,
        case when g.mx_rssi = g.mn_rssi then 0.5 else (e.rssi - g.mn_rssi) * (1.0 / (g.mx_rssi - g.mn_rssi)) end,
        case when g.mx_phase = g.mn_phase then 0.5 else (e.phase - g.mn_phase) * (1.0 / (g.mx_phase - g.mn_phase)) end,
        case when g.mx_frequency = g.mn_frequency then 0.5 else (e.frequency - g.mn_frequency) * (1.0 / (g.mx_frequency - g.mn_frequency)) end] as scaled,
    e.activity
from sides e join fit g using (room, round, side)
