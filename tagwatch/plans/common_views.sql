-- Shared definitions for the DuckDB statements of what each job returns.
-- readings: one row per reading_id, its earliest arrival.
-- trial_meta: room, trial number and gender from names matching d<digit>p<digits><M|F>.
-- room_readings: readings of trials with room 1 or 2.
-- examples: room readings with activity 1 to 4 and eight non-null, non-NaN features.
-- good_lines: latest delivery of each file name, lines parsed and checked.
with
readings as (
    select * exclude (rn_)
    from (
        select *, row_number() over (partition by reading_id order by received_at) as rn_
        from sensor_readings
    )
    where rn_ = 1
),
trial_meta as (
    select
        trial_id,
        file_name,
        case when regexp_full_match(file_name, 'd[0-9]p[0-9]+[MF]') then cast(substr(file_name, 2, 1) as integer) end as room,
        case when regexp_full_match(file_name, 'd[0-9]p[0-9]+[MF]') then cast(regexp_extract(file_name, 'p([0-9]+)', 1) as bigint) end as trial_no,
        case when regexp_full_match(file_name, 'd[0-9]p[0-9]+[MF]') then right(file_name, 1) end as gender
    from trials
),
room_readings as (
    select r.*, m.room, m.gender
    from readings r join trial_meta m using (trial_id)
    where m.room in (1, 2)
),
examples as (
    select *,
        cast(('0x' || substr(md5(concat_ws(':', 1, reading_id)), 1, 8)) as bigint) / 4294967296.0 as u_,
        cast(('0x' || substr(md5(concat_ws(':', 1, trial_id)), 1, 8)) as bigint) / 4294967296.0 as tu_
    from room_readings
    where activity between 1 and 4
      and time_s is not null and not (cast(time_s as varchar) in ('nan', '-nan'))
      and acc_frontal is not null and not (cast(acc_frontal as varchar) in ('nan', '-nan'))
      and acc_vertical is not null and not (cast(acc_vertical as varchar) in ('nan', '-nan'))
      and acc_lateral is not null and not (cast(acc_lateral as varchar) in ('nan', '-nan'))
      and antenna_id is not null
      and rssi is not null and not (cast(rssi as varchar) in ('nan', '-nan'))
      and phase is not null and not (cast(phase as varchar) in ('nan', '-nan'))
      and frequency is not null and not (cast(frequency as varchar) in ('nan', '-nan'))
),
delivered_lines as (
    select distinct on (file_name, delivered_at, line_no) * from reading_lines
),
latest_delivery as (
    select file_name, max(delivered_at) as delivered_at from reading_lines group by file_name
),
parsed_lines as (
    select
        file_name, delivered_at, line_no, line,
        case when suffix(line, chr(13)) then left(line, length(line) - 1) else line end as body_
    from delivered_lines
),
split_lines as (
    select *, list_transform(string_split(body_, ','), lambda x: trim(x, ' ')) as fields_ from parsed_lines
),
checked_lines as (
    select *,
        case
            when trim(body_, ' ') = '' then 'blank'
            when len(fields_) <> 9 then 'field_count'
            when not list_bool_and(list_transform(fields_, lambda x:
                regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) then 'not_number'
            when cast(fields_[5] as double) <> floor(cast(fields_[5] as double))
              or cast(fields_[9] as double) <> floor(cast(fields_[9] as double))
              or cast(fields_[9] as double) < 1 or cast(fields_[9] as double) > 4 then 'bad_value'
        end as reason
    from split_lines
),
good_lines as (
    select
        c.file_name, c.line_no, c.delivered_at,
        cast(fields_[1] as double) as time_s,
        cast(fields_[2] as double) as acc_frontal,
        cast(fields_[3] as double) as acc_vertical,
        cast(fields_[4] as double) as acc_lateral,
        cast(cast(fields_[5] as double) as integer) as antenna_id,
        cast(fields_[6] as double) as rssi,
        cast(fields_[7] as double) as phase,
        cast(fields_[8] as double) as frequency,
        cast(cast(fields_[9] as double) as integer) as activity,
        case when regexp_full_match(c.file_name, 'd[0-9]p[0-9]+[MF]') then cast(substr(c.file_name, 2, 1) as integer) end as room,
        case when regexp_full_match(c.file_name, 'd[0-9]p[0-9]+[MF]') then cast(regexp_extract(c.file_name, 'p([0-9]+)', 1) as bigint) end as trial_no,
        case when regexp_full_match(c.file_name, 'd[0-9]p[0-9]+[MF]') then right(c.file_name, 1) end as gender,
        suffix(c.file_name, 'M') or suffix(c.file_name, 'F') as accepted_
    from checked_lines c join latest_delivery l using (file_name, delivered_at)
    where c.reason is null
)
