select reading_id, room, activity, u_ as u, case when u_ < 0.8 then 'train' else 'test' end as split from examples
