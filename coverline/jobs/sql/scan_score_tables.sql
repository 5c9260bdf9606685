-- SQL has no general decoder for entities, so this knows only a few common ones.
WITH schedules AS (
    SELECT * EXCLUDE (html), regexp_extract_all(
        regexp_extract(
            regexp_extract_all(
                regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table.*?</table>')[2],
            '(?is)<tbody.*</tbody>'),
        '(?is)<tr.*?</tr>') AS table_rows
    FROM score_pages
), numbered AS (
    SELECT *, unnest(table_rows) AS markup, generate_subscripts(table_rows, 1)::INT AS row_no
    FROM schedules
)
SELECT page_id, row_no, sport, team, season, fetched_at,
    flatten([
        repeat(
            [nullif(
                cell.regexp_replace('<[^>]*>', '', 'g')
                    .replace('&nbsp;', ' ').replace('&#252;', 'ü').replace('&#x27;', '''')
                    .replace('&Eacute;', 'É').replace('&auml;', 'ä').replace('&amp;', '&')
                    .regexp_replace('[\s\xA0]+', ' ', 'g').trim(),
                '')],
            coalesce(try_cast(regexp_extract(cell, 'colspan="(\d+)"', 1) AS INT), 1))
        FOR cell IN regexp_extract_all(markup, '(?is)<t[dh].*?</t[dh]>')
    ]) AS cells
FROM numbered
