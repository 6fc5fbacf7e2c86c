SELECT engagement_id, region_id, target_id, hit_probability AS base_hit_probability,
    adjusted_hit_probability, impact_factor, weather_id, cyber_event_id,
    if(fog + jammed + mountain = 0, 'none', concat_ws(
        ',', if(fog = 1, 'fog', NULL), if(jammed = 1, 'jamming', NULL),
        if(mountain = 1, 'terrain', NULL)
    )) AS reasons
FROM {{scored_engagements}}
WHERE result = 'missed'
