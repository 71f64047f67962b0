, folded as (select *, cast(floor(u_ * 10) as integer) as fold from examples),
rounds as (select cast(unnest(range(10)) as integer) as round)
select r.round, f.reading_id, f.room, f.fold, f.activity
from folded f join rounds r on f.fold <> r.round
