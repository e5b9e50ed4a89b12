-- needs: health, levels
-- Truth: Altman risk level; prediction: overall rule level; companies with a truth.
pairs AS (
    SELECT h.symbol, h.risk_level AS truth, a.overall_level AS prediction
    FROM health h JOIN assessment a USING (symbol) WHERE h.risk_level IS NOT NULL
)
