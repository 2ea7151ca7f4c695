-- include: _clean_chain, _elt_standardize
SELECT * FROM std_elt
