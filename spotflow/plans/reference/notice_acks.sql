-- 500 for a null, empty or JSON-null body (JSON white space around it), else 202.
select post_id,
       cast(case when body is null or body = ''
                      or regexp_matches(body, '^[ \t\r\n]*null[ \t\r\n]*$') then 500
                 else 202 end as int) as status
from notice_posts
