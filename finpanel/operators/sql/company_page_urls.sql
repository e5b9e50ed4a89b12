WITH d AS (SELECT DISTINCT symbol, name, exchange FROM companies),
s AS (
    SELECT *, coalesce(regexp_replace(regexp_replace(regexp_replace(
        replace(strip_accents(replace(replace(lower(nfc_normalize(name)), 'đ', 'd'), 'Đ', 'd')), ' ', '-'),
        '[^a-z0-9-]', '', 'g'), '-+', '-', 'g'), '^-+|-+$', '', 'g'), '') AS slug
    FROM d
)
SELECT symbol, name, exchange, slug,
    lower('https://data.example.com/du-lieu/' || exchange || '/' || symbol || CASE WHEN slug <> '' THEN '-' || slug ELSE '' END || '.chn') AS profile_url,
    'https://data.example.com/doanh-nghiep/' || symbol || '/tin-doanh-nghiep' AS news_url
FROM s
