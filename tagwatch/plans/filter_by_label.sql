select reading_id, room, activity from examples where activity in (4)
