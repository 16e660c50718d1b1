SELECT DISTINCT lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode FROM area_mode_survey
