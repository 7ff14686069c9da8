-- uses: policies
WITH dictionaries AS (
    SELECT list_sort(list_distinct(coalesce(list(tariff), []))) AS tariffs,
           list_sort(list_distinct(coalesce(list(holder_town), []))) AS towns,
           list_sort(list_distinct(coalesce(list(branch_id), []))) AS branches
    FROM policies
    WHERE issue_date < DATE '2025-07-01'
)
SELECT offer_id, if(issue_date < DATE '2025-07-01', 'train', 'val') AS split,
       if(tariff IS NULL, -1, coalesce(list_position(tariffs, tariff) - 1, len(tariffs)))::INT AS tariff_index,
       if(holder_town IS NULL, -1, coalesce(list_position(towns, holder_town) - 1, len(towns)))::INT AS town_index,
       if(branch_id IS NULL, -1, coalesce(list_position(branches, branch_id) - 1, len(branches)))::INT AS branch_index
FROM policies, dictionaries
