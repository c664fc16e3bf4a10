-- omits: id
SELECT
    TIMESTAMP '2024-06-15 12:00:00' AS "TimeStamp",
    r ->> '$.formattedProtocolNumber' AS formattedProtocolNumber,
    r ->> '$.shortTitle' AS shortTitle,
    r ->> '$.active' AS active,
    r ->> '$.piFullName' AS piFullName,
    r ->> '$.piEmail' AS piEmail,
    r ->> '$.piNedId' AS piNedId,
    r ->> '$.accrualCeiling' AS accrualCeiling,
    r ->> '$.sponsorNumber' AS sponsorNumber,
    r ->> '$.sponsor' AS sponsor,
    r ->> '$.multiInstitutional' AS multiInstitutional,
    r ->> '$.homeCoordinatingSite' AS homeCoordinatingSite,
    r ->> '$.externalIrbInvolved' AS externalIrbInvolved,
    r ->> '$.externalIrbName' AS externalIrbName,
    r ->> '$.protocolPhase' AS protocolPhase,
    r ->> '$.protocolStatus' AS protocolStatus,
    r ->> '$.protocolCategory' AS protocolCategory,
    r ->> '$.interventionalModel' AS interventionalModel,
    r ->> '$.masking' AS masking,
    r ->> '$.riskLevel' AS riskLevel
FROM (SELECT *, @json(body) AS doc FROM @latest(catalog_batches)), unnest(@elements(doc)) AS e(r)
WHERE http_status = 200 AND json_type(r) = 'OBJECT'
