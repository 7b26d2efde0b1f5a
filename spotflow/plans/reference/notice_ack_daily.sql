-- Posts per UTC day and status, with how many of them yield a restart request.
with s as (
    select post_id, cast(received_at as date) as day,
           case when body is null or body = ''
                     or regexp_matches(body, '^[ \t\r\n]*null[ \t\r\n]*$') then 500
                else 202 end as status,
           case when json_valid(body) and json_type(body::json) = 'OBJECT'
                     and json_type(body::json, '$.name') = 'VARCHAR'
                     and json_type(body::json, '$.rgname') = 'VARCHAR'
                     and (body::json ->> '$.name') <> ''
                     and (body::json ->> '$.rgname') <> '' then 1 else 0 end as restart
    from notice_posts
)
select day, cast(status as int) as status, count(*) as posts, cast(sum(restart) as bigint) as restarts
from s
group by day, status
