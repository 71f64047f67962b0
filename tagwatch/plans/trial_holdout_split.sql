select reading_id, trial_id, room, activity, case when tu_ < 0.8 then 'train' else 'test' end as split from examples
