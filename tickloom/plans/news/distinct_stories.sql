-- uses: tidy_news
SELECT *, coalesce(regexp_matches(lower(title), 'hack(s|ed)?|exploit|out(age|flow)|bulletin')
                OR regexp_matches(lower(source), 'hack(s|ed)?|exploit|out(age|flow)|bulletin'), false) AS found
FROM tidy_news
QUALIFY row_number() OVER (PARTITION BY coalesce(link, '') ORDER BY seq) = 1
