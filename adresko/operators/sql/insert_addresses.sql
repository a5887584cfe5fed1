, eligible AS (
  SELECT id, min(change_seq) AS first_seq FROM validated_changes
  WHERE accepted AND numero IS NOT NULL AND nom_voie IS NOT NULL AND id NOT IN (SELECT id FROM adresse)
  GROUP BY id)
SELECT v.change_seq, v.id,
  CASE WHEN NOT v.accepted THEN 'rejected_invalid'
    WHEN v.numero IS NULL OR v.nom_voie IS NULL THEN 'rejected_incomplete'
    WHEN v.id IN (SELECT id FROM adresse) THEN 'rejected_existing'
    WHEN v.change_seq = e.first_seq THEN 'inserted'
    ELSE 'rejected_existing' END AS outcome
FROM validated_changes v LEFT JOIN eligible e ON e.id = v.id
