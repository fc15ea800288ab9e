-- The gift cells with their amount.
SELECT *, CASE WHEN octet_length(payload) >= 4
  THEN ((('0x' || substring(hex(payload), 1, 8))::BIGINT + 2147483648) % 4294967296 - 2147483648)::INTEGER END AS balloon_num
FROM gift_cells
