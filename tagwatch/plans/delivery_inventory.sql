, per_delivery as (
    select file_name, delivered_at, count(*) as lines, count(*) filter (where reason is null) as valid_lines
    from checked_lines group by file_name, delivered_at
),
ranked as (
    select *, count(*) over (partition by file_name) as deliveries,
           row_number() over (partition by file_name order by delivered_at desc) as rk
    from per_delivery
)
select file_name, deliveries, delivered_at as latest_delivered_at,
       suffix(file_name, 'M') or suffix(file_name, 'F') as accepted,
       regexp_full_match(file_name, 'd[0-9]p[0-9]+[MF]') as trial_pattern,
       lines, valid_lines
from ranked where rk = 1
