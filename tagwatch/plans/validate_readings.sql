, r as (
    select rd.*, m.trial_id is not null as known, m.room
    from readings rd left join trial_meta m using (trial_id)
),
flags as (
    select reading_id, trial_id, list_sort(list_distinct(list_filter([
        case when not known then 'unknown_trial' end,
        case when known and room is null then 'no_room' end,
        case when activity is null then 'missing_label' end,
        case when activity is not null and activity not in (1, 2, 3, 4) then 'bad_label' end,
        case when time_s is null or acc_frontal is null or acc_vertical is null or acc_lateral is null
               or antenna_id is null or rssi is null or phase is null or frequency is null then 'missing_feature' end,
        case when (cast(time_s as varchar) in ('nan', '-nan')) or (cast(acc_frontal as varchar) in ('nan', '-nan')) or (cast(acc_vertical as varchar) in ('nan', '-nan')) or (cast(acc_lateral as varchar) in ('nan', '-nan'))
               or (cast(rssi as varchar) in ('nan', '-nan')) or (cast(phase as varchar) in ('nan', '-nan')) or (cast(frequency as varchar) in ('nan', '-nan')) then 'nan_feature' end,
        case when antenna_id < 1 or antenna_id > 4 or (antenna_id = 4 and room = 2) then 'bad_antenna' end,
        case when not (cast(time_s as varchar) in ('nan', '-nan')) and (time_s < 0 or time_s * 40 <> floor(time_s * 40)) then 'time_off_grid' end,
        case when not (cast(frequency as varchar) in ('nan', '-nan')) and (frequency < 920.25 or frequency > 925.75
               or (frequency - 920.25) / 0.5 <> floor((frequency - 920.25) / 0.5)) then 'frequency_off_grid' end
    ], lambda x: x is not null))) as reasons
    from r
)
select reading_id, trial_id, reasons from flags where len(reasons) > 0
