-- uses: fold_rows
SELECT * EXCLUDE (fold) FROM fold_rows WHERE fold = 0
