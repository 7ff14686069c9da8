-- uses: purchases
SELECT client_id, offer_id,
       avg(total_premium) OVER prev3 AS premium_prev3, avg(total_premium) OVER last3 AS premium_last3,
       avg(total_premium) OVER all_before AS premium_all_before,
       avg(sum_insured) OVER prev3 AS cover_prev3, avg(sum_insured) OVER last3 AS cover_last3,
       avg(sum_insured) OVER all_before AS cover_all_before
FROM purchases
WINDOW prev3 AS (PARTITION BY client_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       last3 AS (PARTITION BY client_id ORDER BY place ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       all_before AS (PARTITION BY client_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
