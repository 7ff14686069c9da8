-- Every cell of the five raw tables as text, with the type in which it is stored.
SELECT table_name, column_name, cell.text AS text, cell.stored_as AS stored_as
FROM (
    SELECT 'offers' AS table_name, *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, stored_as: typeof(COLUMNS(*))} FROM offers)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'offer_parties', *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, stored_as: typeof(COLUMNS(*))} FROM offer_parties) ON COLUMNS(*))
    UNION ALL
    SELECT 'client_master', *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, stored_as: typeof(COLUMNS(*))} FROM client_master) ON COLUMNS(*))
    UNION ALL
    SELECT 'product_types', *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, stored_as: typeof(COLUMNS(*))} FROM product_types) ON COLUMNS(*))
    UNION ALL
    SELECT 'party_roles', *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, stored_as: typeof(COLUMNS(*))} FROM party_roles) ON COLUMNS(*))
)
