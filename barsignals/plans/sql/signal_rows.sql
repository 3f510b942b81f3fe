-- uses: screened_rows, symbol_universe
SELECT * FROM screened_rows SEMI JOIN symbol_universe USING (ticker)
