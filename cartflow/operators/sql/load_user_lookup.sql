-- Python str.strip() white space: ASCII space controls, U+001C..U+001F, U+0085 and Unicode separators.
WITH f AS (SELECT id, pos,
  regexp_replace(coalesce(name.firstname, '') || ' ' || coalesce(name.lastname, ''),
                 '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS user_name,
  coalesce(email, '') AS user_email, coalesce(address.city, '') AS user_city
  FROM store_users WHERE id IS NOT NULL)
SELECT id, arg_min(user_name, pos) AS user_name, arg_min(user_email, pos) AS user_email,
       arg_min(user_city, pos) AS user_city
FROM f GROUP BY id
