, reasons as (
    select room,
        case
            when activity is null then 'missing_label'
            when activity not in (1, 2, 3, 4) then 'bad_label'
            when time_s is null or acc_frontal is null or acc_vertical is null or acc_lateral is null
              or antenna_id is null or rssi is null or phase is null or frequency is null then 'missing_feature'
            when cast(time_s as varchar) in ('nan', '-nan') or cast(acc_frontal as varchar) in ('nan', '-nan')
              or cast(acc_vertical as varchar) in ('nan', '-nan') or cast(acc_lateral as varchar) in ('nan', '-nan')
              or cast(rssi as varchar) in ('nan', '-nan') or cast(phase as varchar) in ('nan', '-nan')
              or cast(frequency as varchar) in ('nan', '-nan') then 'nan_feature'
        end as reason
    from room_readings
)
select room, reason, count(*) as readings from reasons where reason is not null group by all
