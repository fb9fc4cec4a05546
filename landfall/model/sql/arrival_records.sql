-- Every raw arrival record, converted.
SELECT
    TRY_CAST(trunc(cicid) AS BIGINT) AS imm_main_cic_id,
    TRY_CAST(trunc(i94yr) AS INTEGER) AS imm_year,
    TRY_CAST(trunc(i94mon) AS INTEGER) AS imm_month,
    TRY_CAST(trunc(i94cit) AS INTEGER) AS imm_cntyl,
    TRY_CAST(trunc(i94visa) AS INTEGER) AS imm_visa,
    i94port AS imm_port,
    DATE '1960-01-01' + TRY_CAST(
        CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549 THEN floor(arrdate) END AS INTEGER
    ) AS imm_arrival_date,
    DATE '1960-01-01' + TRY_CAST(
        CASE WHEN floor(depdate) BETWEEN -715509 AND 2936549 THEN floor(depdate) END AS INTEGER
    ) AS imm_departure_date,
    TRY_CAST(trunc(i94mode) AS INTEGER) AS imm_model,
    i94addr AS imm_address,
    airline AS imm_airline,
    fltno AS imm_flight_no,
    TRY_CAST(trunc(biryear) AS INTEGER) AS imm_person_birth_year,
    gender AS imm_person_gender,
    visatype AS imm_visatype,
    received_at
FROM arrivals
