-- The five score columns plus the chrom_pos_ref_alt variant id.
SELECT chrom, pos, ref, alt, am_pathogenicity, chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt AS variant_id FROM missense_scores
