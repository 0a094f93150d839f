"""Reference SQL (DuckDB dialect) for the stored-bundle checks."""

BUNDLE_CHECKS = """
WITH l AS (SELECT DISTINCT ON (bundle_id, layer_no) * FROM bundle_layers ORDER BY bundle_id, layer_no),
c AS (SELECT *, lag(out_dim) OVER (PARTITION BY bundle_id ORDER BY layer_no) AS prev_out FROM l),
per AS (
  SELECT bundle_id, count(*) AS layers, min(layer_no) AS first_no, max(layer_no) AS last_no,
         bool_and(coalesce(len(weight) = in_dim * out_dim AND len(bias) = out_dim
                  AND CASE WHEN layer_no = 1 THEN in_dim = 16 ELSE in_dim = prev_out END
                  AND CASE WHEN kind = 'hidden' THEN coalesce(len(bn_running_mean) = out_dim
                           AND len(bn_running_var) = out_dim AND len(bn_gamma) = out_dim
                           AND len(bn_beta) = out_dim, false) ELSE true END, false)) AS layers_ok,
         arg_max(kind, layer_no) AS last_kind, arg_max(out_dim, layer_no) AS last_out,
         count(*) FILTER (WHERE kind NOT IN ('hidden', 'output')) AS bad_kind,
         count(*) FILTER (WHERE kind = 'output') AS outputs,
         sum(len(weight) + len(bias) + CASE WHEN kind = 'hidden' THEN 2 * out_dim ELSE 0 END) AS params
  FROM c GROUP BY bundle_id)
SELECT b.bundle_id, CAST(coalesce(p.layers, 0) AS INTEGER) AS layers,
       CAST(coalesce(p.params, 0) AS BIGINT) AS parameters,
       coalesce(len(b.mean) = 16 AND len(b.std) = 16 AND p.first_no = 1 AND p.last_no = p.layers
                AND p.layers_ok AND p.last_kind = 'output' AND p.last_out = 1 AND p.bad_kind = 0
                AND p.outputs = 1, false) AS complete
FROM model_bundles b LEFT JOIN per p USING (bundle_id)
"""
