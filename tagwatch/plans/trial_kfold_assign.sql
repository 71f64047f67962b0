select reading_id, trial_id, room, activity, cast(floor(tu_ * 10) as integer) as fold from examples
