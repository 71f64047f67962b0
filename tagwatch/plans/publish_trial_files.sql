, published as (
    select m.trial_id, m.room, m.file_name
    from trial_meta m join trials t using (trial_id)
    where m.room in (1, 2)
    qualify row_number() over (partition by m.file_name order by t.uploaded_at desc, m.trial_id desc) = 1
)
select p.room, p.file_name, e.time_s, e.acc_frontal, e.acc_vertical, e.acc_lateral,
       e.antenna_id, e.rssi, e.phase, e.frequency, e.activity
from examples e join published p using (trial_id)
where isfinite(e.time_s) and isfinite(e.acc_frontal) and isfinite(e.acc_vertical) and isfinite(e.acc_lateral)
  and isfinite(e.rssi) and isfinite(e.phase) and isfinite(e.frequency)
