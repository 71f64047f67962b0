, keyed as (
    select reading_id, room, cast(('0x' || substr(md5(concat_ws(':', 12, reading_id)), 1, 8)) as bigint) as sort_key
    from examples
)
select reading_id, room, sort_key, row_number() over (partition by room order by sort_key, reading_id) as position
from keyed
