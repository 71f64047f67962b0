, tok as (
    select request_id, list_filter(regexp_split_to_array(args, '[ \t]+'), lambda x: x <> '') as t from eval_requests
),
e as (
    select request_id, t,
        case when len(t) <> 2 then 'argument_count'
             when t[1] not in ('-s1', '-s2', '-s1b', '-s2b') then 'unknown_dataset'
             when t[2] not in ('-ho', '-cv') then 'unknown_method' end as error
    from tok
)
select request_id, error is null as valid,
       case when error is null then t[1] end as dataset,
       case when error is null then t[2] end as method,
       error
from e
