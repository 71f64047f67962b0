select reading_id, room, activity, cast(floor(u_ * 10) as integer) as fold from examples
