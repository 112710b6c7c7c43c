-- Shared: the named units, and every pair of a unit and a unit at or above it.
units AS (
    SELECT unit_id, parent_unit_id,
           regexp_replace(agency_nm, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$',
                          '', 'g') AS agency_name
    FROM agency_units
),
ancestors (below, above) AS (
    SELECT unit_id, unit_id FROM units
    UNION
    SELECT below, parent.unit_id
    FROM ancestors
    JOIN units AS child ON child.unit_id = above
    JOIN units AS parent ON parent.unit_id = child.parent_unit_id
)
