SELECT coalesce(group_symbol, symbol) AS asset, ts::DATE AS day, symbol, price AS close
FROM good_ticks LEFT JOIN identities USING (symbol)
QUALIFY row_number() OVER (PARTITION BY asset, day ORDER BY ts DESC, tick_id DESC) = 1
