-- Masked mean of each token-state row with one mask value per token; the divisor is at least 1e-9.
SELECT state_id, post_id,
       list_transform(range(len(states[1])), lambda j:
         (list_sum(list_transform(range(len(states)), lambda t: states[t + 1][j + 1]::DOUBLE * mask[t + 1]))
          / greatest(list_sum(mask)::DOUBLE, 1e-9))::FLOAT) AS embedding
FROM token_states
WHERE states IS NOT NULL AND len(states) = len(mask)
