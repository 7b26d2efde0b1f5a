-- Posts whose body is a JSON object with non-empty string fields name and rgname.
with o as (
    select post_id, body::json as j
    from notice_posts
    where json_valid(body) and json_type(body::json) = 'OBJECT'
)
select post_id, j ->> '$.rgname' as rgname, j ->> '$.name' as name
from o
where json_type(j, '$.name') = 'VARCHAR' and json_type(j, '$.rgname') = 'VARCHAR'
  and (j ->> '$.name') <> '' and (j ->> '$.rgname') <> ''
