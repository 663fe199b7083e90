-- The pairs of the area bridge, each once.
SELECT DISTINCT src_area, dst_area FROM area_bridge
