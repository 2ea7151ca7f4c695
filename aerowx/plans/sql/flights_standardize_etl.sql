-- include: _clean_chain, _etl_standardize
SELECT * FROM std_etl
